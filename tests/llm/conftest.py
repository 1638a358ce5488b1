"""The session and folders of the other tests serve these as well."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                         T.StructField("lang", T.StringType()), T.StructField("spans", T.StringType())])

#: Made up for the tests: NULL, empty, blank and long texts, repeats, rare white space.
PASSAGE = " ".join(f"word{k}" for k in range(30))
TEXTS = [None, "", "  \n\t ", "One", "one two", "Don't stop -- 3.14!", "a  b \n\n c d   e", "été　日本語 🙂",
         PASSAGE, f"before it {PASSAGE} and after", f"{PASSAGE} {PASSAGE}", "x" * 5000, "na " * 400, PASSAGE, "12 34 -- 56"]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd texts, with a column whose name the operators use themselves."""
    rows = [(k, t, None if k % 4 == 0 else "en", f"own {k}") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3).cache()


@pytest.fixture(scope="session")
def odd_docs(docs):
    """The same with a NULL key and a row twice."""
    return docs.unionByName(docs.limit(0)).unionByName(
        docs.sparkSession.createDataFrame([(None, "no key here", None, None), (8, PASSAGE, "en", "own 8")], DOCUMENT))


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
