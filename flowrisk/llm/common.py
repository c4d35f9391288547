"""What the text operators share: reading tables, storing intermediate ones, naming documents."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrisk.session import scratch_location
from flowrisk.sources.tables import table_path

# ASCII letters in lower case; ASCII characters that are neither letters nor digits become spaces.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and go on from the written copy.

    Later steps then read the copy instead of repeating the work, also after an
    executor is lost.
    """
    path = scratch_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """16 bytes that name a document by its id and whole text, so repeated or missing ids don't mix texts."""
    return F.unhex(F.md5(F.concat_ws(":", F.col(id_column).cast("string"), F.lit(""), F.col(text_column))))


def words_of(text: bytes) -> list[bytes]:
    """Words of UTF-8 text: runs of digits, letters a-z (A-Z lower-cased) and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def blocks_of(text: bytes, size: int = 1 << 23) -> Iterator[bytes]:
    """Cut ``text`` at ASCII spaces or line ends into blocks of about ``size`` bytes; no word is split."""
    start = 0
    while len(text) - start > size:
        cut = max(text.rfind(b" ", start, start + size), text.rfind(b"\n", start, start + size))
        if cut <= start:  # one word longer than a block
            ends = [p for p in (text.find(b" ", start + size), text.find(b"\n", start + size)) if p >= 0]
            cut = min(ends, default=len(text))
        yield text[start:cut]
        start = cut
    yield text[start:]
