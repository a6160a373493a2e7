"""Language identification by compression.

Every language has a dictionary of plain text.  A text is compressed in short
pieces against each dictionary, and the language whose dictionary makes it
smallest is the answer.  A text without letters gets ``und``.  ``accepted`` is
false for those and for texts whose two best languages lie within
``min_margin`` bytes of each other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
DICTIONARY_BYTES = 16 << 10
EXCERPT_BYTES = 200
PIECE_BYTES = 2048
_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> bytes:
    """Lower-case words, single-spaced, without digits and signs; nothing if there is no letter (``½`` and ``²`` are none)."""
    words = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    return words.encode() if any(map(str.isalpha, words)) else b""


def learn_dictionaries(docs: DataFrame, text: str = "text", lang: str = "lang", order: str | Column = "doc_id",
                       excerpts: int = 4 * DICTIONARY_BYTES // EXCERPT_BYTES) -> dict[str, bytes]:
    """A dictionary for each language, the most frequent language first.

    At most ``excerpts`` short excerpts a language are fetched, each from the
    middle of another document, so what comes to the driver is bounded.
    """
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    place = Window.partitionBy(lang).orderBy(F.xxhash64(order), order)
    middle = F.substring(F.col(text), (F.length(text) / 3).cast("int") + 1, F.lit(2 * EXCERPT_BYTES))
    rows = (known.select(F.col(lang).alias("lang"), middle.alias("part"), F.row_number().over(place).alias("place"))
            .where(F.col("place") <= excerpts).collect())
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    parts: dict[str, dict[bytes, None]] = defaultdict(dict)
    for row in sorted(rows, key=lambda r: (r["lang"], r["place"])):
        parts[row["lang"]][letters_only(row["part"])[:EXCERPT_BYTES]] = None
    return {k: b" ".join(parts[k])[:DICTIONARY_BYTES] for k in sorted(parts, key=lambda k: (-counts[k], k))}


def _compressors(dictionaries: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    made = []
    for data in dictionaries.values():
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=PIECE_BYTES, dict_size=len(data), strategy=zstandard.STRATEGY_LAZY, min_match=4,
            write_content_size=0, write_checksum=0, write_dict_id=0)
        own = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(data) >= 8 else None
        made.append(zstandard.ZstdCompressor(dict_data=own, compression_params=settings))
    return made


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_margin: int = 1) -> DataFrame:
    """``docs`` plus ``lang_pred``, ``lang_score`` (0 to 1) and ``accepted``."""
    names = list(dictionaries)
    schema = T.StructType([*(f for f in docs.schema if f.name not in ("lang_pred", "lang_score", "accepted")), T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])
    kept = [f.name for f in schema][:-3]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(dictionaries)

        def judge(value: str | None) -> tuple[str, float, bool]:
            data = letters_only(value)
            if not data or not names:
                return UNKNOWN, 0.0, False
            pieces = [data[k:k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
            sizes = [sum(len(c.compress(p)) for p in pieces) for c in compressors]
            best, *rest = sorted(sizes)
            share = 1 / sum(2.0 ** max(best - s, -60) for s in sizes)
            return names[sizes.index(best)], share, not rest or rest[0] - best >= min_margin

        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column(kept.index(text))]
            columns = [pa.array(c, k) for c, k in zip(zip(*found) if found else ([], [], []), (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)

    return docs.select(*kept).mapInArrow(run, schema)
