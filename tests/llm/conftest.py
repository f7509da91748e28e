import pytest
from pyspark.sql import functions as F

#: Made up for the tests: nulls, empty and blank texts, repeated rows, junk bytes, and one long text.
TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "a  b   c   d\n\n<|endoftext|> E é"),
    *((i, "shared line\nown words number %d go here and on\n Shared LINE " % i) for i in range(10, 22)),
    (30, " ".join(f"w{k % 700}" for k in range(6000))), (31, " ".join(f"w{k % 700}" for k in range(6000)) + " more"),
    (32, "you are a fool " * 12), (32, "you are a fool " * 12), (33, "### $$$ %%% " * 30),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents, with a column whose name the operations use for themselves."""
    return spark.createDataFrame(TEXTS, "doc_id bigint, text string").withColumn("lang", F.when(F.col("doc_id") > 4, "en")).withColumn("n_words", F.lit("mine")).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
