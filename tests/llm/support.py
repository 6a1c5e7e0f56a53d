"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlake.llm.corpus import SCHEMAS
from cohortlake.sources.metadata import metadata_frame
from cohortlake.sources.tables import table_path

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def generate_text(seed, num_words):
    """Generate sentences and lines of synthetic words, deterministically for a given seed."""
    rng, parts = random.Random(seed), []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 4])))
        parts.append(word.capitalize() if i % 11 == 0 else word)
        parts.append(" " if i % 11 < 10 else rng.choice([". ", ". ", ".\n"]))
    return "".join(parts).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words",
    "  edges \n",
    "ÀB İstanbul STRAẞE J\u030c e\u0301 \u0301x ΟΔΟΣ",
    "no\u00a0break\u2003wide\x1cfield\x85next\u2028line",
    "nul\x00byte 🙂🙂 漢字かな it's 12,5% <s> <|endoftext|> ▁ ~ a~b ~",
    "same same same same same same same same same same same same",
    "x" * 20_000,
    generate_text("long", 30_000),
]


def documents(spark, texts, lang="en", source="web"):
    rows = [(i, text, lang, source, len(text or "")) for i, text in enumerate(texts)]
    return metadata_frame(spark, rows, SCHEMAS["documents"])


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    intermediate_names = "_0 _1 carried document key row group x words number range piece page kept".split()
    return df.withColumns(
        dict.fromkeys([*names, *intermediate_names, "odd.name"], lit("unrelated"))
    )


def words(text, pattern):
    return re.findall(
        pattern, re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def write_corpus(output_dir, **rows_by_table):
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, ())]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, table_path(output_dir, name))
    return str(output_dir)
