"""Rules that reject junk texts: too few words, repeated wording, or an unlikely compressed size.

Prose of one length compresses by much the same factor in any language. Repetitive text
shrinks far more, and encoded or random text hardly at all. So a text is held against a band of
compression ratios for its length, both as a whole and in chunks, which find junk that a long
sound text would hide. The chunks cover the text to its last byte.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import per_text
from .words import SPACE, mix, pieces, split_words, window_hashes, windows_in_texts, word_hashes

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: From this many bytes on, the least and greatest ratio of size to compressed size of prose.
#: Short texts repeat less and carry the format's own bytes, so both limits rise with length.
WHOLE_BANDS = [(0, 0.0, 2.6), (256, 0.95, 2.8), (1024, 1.35, 3.2), (4096, 1.4, 3.6), (16384, 1.45, 4.0), (65536, 1.45, 4.5)]

#: Chunks of so many bytes, and the band for them. Long chunks show repetition, short ones find
#: encoded data in a text of any length.
CHUNK_BANDS = {4096: (1.35, 3.6), 512: (1.25, 3.6)}
#: A text is rejected if chunks of one size outside their band hold more than this share of its bytes.
BAD_CHUNKS = 0.2

LEVEL = 3
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, bad_chunks double, base_failed boolean, kept boolean"


def judge_quality(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Measure every whole text and say whether it is kept.

    Returns row (a struct of the input columns, or those in keep) and COLUMNS. base_failed:
    fewer than MIN_WORDS words, or more than MAX_REPEATED_PERCENT of them in runs of eight words
    found twice. kept: not base_failed, and the compression ratios of the text and its chunks
    lie in their bands. A null or empty text has no words and is rejected. Repeated rows are
    judged alike.
    """
    return per_text(docs, text_col, lambda: partial(measure, zstandard.ZstdCompressor(level=LEVEL)), COLUMNS, keep)


def measure(zstd: zstandard.ZstdCompressor, texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    ends = byte_ends(words, texts)
    chars = sums((words.data & 0xC0 != 0x80) & ~SPACE[words.data], ends)
    symbols = sums(SYMBOLS[words.data], ends)
    counts = words.counts
    repeated = repeated_words(words)
    raw = [words.data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
    lines = np.array([repeated_lines(x) for x in raw], np.int64)
    ratios = np.array([ratio(zstd, x) for x in raw], float)
    bad = np.array([bad_chunks(zstd, x) for x in raw], float)
    failed = (counts < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * counts)
    band = np.searchsorted([x[0] for x in WHOLE_BANDS], np.diff(ends), "right") - 1
    low, high = (np.array([x[i] for x in WHOLE_BANDS])[band] for i in (1, 2))
    kept = ~failed & (ratios >= low) & (ratios <= high) & (bad <= BAD_CHUNKS)
    return {"n_words": counts, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": lines, "n_repeat_words": repeated, "ratio": ratios, "bad_chunks": bad, "base_failed": failed, "kept": kept}


def byte_ends(words, texts: pa.Array) -> np.ndarray:
    sizes = np.array(pc.binary_length(texts).to_pylist(), np.int64)
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def sums(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set in each range between two ends."""
    return np.array([np.count_nonzero(flags[a:b]) for a, b in zip(ends[:-1], ends[1:])], np.int64)


def repeated_words(words) -> np.ndarray:
    """For each text, its words inside runs of eight words that it holds at least twice."""
    at = windows_in_texts(words.first, REPEAT_WINDOW)
    if not len(at):
        return np.zeros(len(words.first) - 1, np.int64)
    text = words.text_of()
    keys = mix(window_hashes(word_hashes(words), REPEAT_WINDOW)[at] + mix(text[at].astype(np.uint64)))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    twice = at[times[which] > 1]
    inside = np.zeros(len(words.starts), bool)
    inside[pieces(twice, np.full(len(twice), REPEAT_WINDOW))] = True
    return sums(inside, words.first)


def repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\x0b\f\r")]
    return len(lines) - len(set(lines))


def ratio(zstd: zstandard.ZstdCompressor, text: bytes) -> float:
    return len(text) / len(zstd.compress(text))


def bad_chunks(zstd: zstandard.ZstdCompressor, text: bytes) -> float:
    """The share of bytes in chunks whose ratio is outside their band, for the chunk size where it is greatest.

    What is left after the last full chunk is judged by the last bytes of the text, as many as a
    chunk has. A text below the smallest chunk has none.
    """
    worst = 0
    for size, band in CHUNK_BANDS.items():
        if len(text) >= size:
            bad = sum(size for i in range(0, len(text) - size + 1, size) if outside(zstd, text[i : i + size], *band))
            rest = len(text) % size
            worst = max(worst, bad + (rest if rest and outside(zstd, text[-size:], *band) else 0))
    return worst / max(1, len(text))


def outside(zstd: zstandard.ZstdCompressor, text: bytes, low: float, high: float) -> bool:
    return not low <= ratio(zstd, text) <= high


def quality_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures and the verdict for every document."""
    judged = judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), keep=["doc_id"])
    return judged.select("row.doc_id", *[F.col(c.split()[0]) for c in COLUMNS.split(", ")])
