"""Corpus jobs over a folder of tables: `(spark, folder) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.inner_products import top_inner_products
from martforge.llm.line_labels import judge, train
from martforge.llm.mixing import mixed_words
from martforge.llm.near_duplicates import near_duplicates
from martforge.llm.packing import pack
from martforge.llm.repeated_passages import cut_repeated_passages
from martforge.llm.repeated_windows import remove_repeated_windows
from martforge.llm.sharding import shard_documents
from martforge.llm.wavelet import read_token_files, write_token_files
from martforge.llm.whitening import fit, usable, whiten
from martforge.runtime import work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-equal texts and whether it stays."""
    return near_duplicates(_documents(spark, folder))


def drop_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses to earlier ones, and a digest of what stays."""
    kept = remove_repeated_windows(_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that each document repeats from an earlier one."""
    return cut_repeated_passages(_documents(spark, folder)).select("doc_id", "n_words", "n_removed", "removed")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of all sources by weight."""
    return mixed_words(_documents(spark, folder))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of 16 and a place in it for each document, equal texts together."""
    sharded = shard_documents(_documents(spark, folder))
    return sharded.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Token sequences of the whole corpus, one row a piece with a checksum of its ids."""
    pieces = pack(_documents(spark, folder))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it stays."""
    docs = _documents(spark, folder)
    field = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    judged = judge(docs.select("doc_id", "text"), field)
    return judged.drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner products for every twentieth one, in steps of 1/64."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    # Non-finite components stay as they are, to be left out by the search.
    whole = lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * 64).cast("double")).otherwise(x.cast("double"))
    vectors = rows.select(F.col("vec_id").cast("long"), F.transform("embedding", whole).alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back, and give each document's place in them and a checksum."""
    path = work_dir(spark, "token-files")
    write_token_files(_documents(spark, folder), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector, in steps of 1/64 from a million on, along the 16 strongest components, one row a component.

    `deviation` is the squared distance from the mean times the square of the
    number of distinct vectors, which is a whole number.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(usable("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long") + 1_000_000)
    rows = rows.select(F.col("vec_id").cast("long"), steps.alias("vector"))
    found = fit(rows, 16)
    sums = F.array(*[F.lit(int(x)) for x in found.sums]).cast("array<long>")
    squares = F.zip_with("vector", sums, lambda x, s: (x * found.n - s) * (x * found.n - s))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b)
    explained = F.array(*[F.lit(float(x / found.total)) for x in found.values]).cast("array<double>")
    rows = whiten(rows.withColumn("deviation", deviation), found)
    rows = rows.select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("component", "at"))
    return rows.select(
        "vec_id", (F.col("component") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "at.whitened", "at.explained", F.lit(found.identity_error).alias("identity_error")
    )
