"""Trimming, normalising and label parsing agree with a plain-Python statement of the rules.

The strings are random, built from spaces of every kind, tabs, line feeds,
letters of both cases and punctuation.
"""

from __future__ import annotations

import random

from pyspark.sql.types import StringType, StructField, StructType

from churnlake.functions import SPACES, flatten_lines, normalize_text, parse_flag, trim_text

ALPHABET = list(SPACES) + ["\t", "\n", "\r", "t", "r", "u", "e", "T", "R", "U", "E", ".", "x", "Y", "1", ","]


def _python_trim(s: str) -> str:
    return s.strip(SPACES)


def test_text_rules_match_plain_python(spark):
    rng = random.Random(17)
    values = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    values += [" true", "TRUE.", "\ttrue", "true\t", None]
    df = spark.createDataFrame([(v,) for v in values], StructType([StructField("v", StringType())]))
    rows = df.select("v", trim_text("v"), normalize_text("v"), flatten_lines("v"), parse_flag("v")).collect()
    for v, trimmed, normalised, flattened, flag in rows:
        if v is None:
            assert (trimmed, normalised, flattened, flag) == (None, None, None, False)
            continue
        assert trimmed == _python_trim(v)
        assert normalised == _python_trim(v).lower()
        assert flattened == _python_trim(v).replace("\n", ", ")
        assert flag == _python_trim(v).lower().startswith("true")
