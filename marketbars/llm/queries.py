"""One ready-to-run job per corpus operator, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import (centroids, credentials, group_join, infill, packing, pii, pivots, records, suffixes, tiling, toxicity,
                            url_filter, wrappers)
from marketbars.llm.common import work_path
from marketbars.sources.tables import read_table

#: (host, path, action) of the crawl's URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, on which the toxicity model is never trained."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or in reordered passages."""
    return tiling.benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for every page's URL; pages without a rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    judged = url_filter.filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into 2,048-token windows of the corpus's mixture, one row per piece."""
    return packing.pack(read_table(spark, tables_dir, "documents")).drop("ids")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_main_text(read_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return pivots.top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return pii.find_personal_data(docs, pii.train(docs))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """Trained on the labelled documents that aren't held out."""
    return toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out()))


def toxic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity and its offending sentences."""
    docs = read_table(spark, tables_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "sentences")


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to record files with an index, and read them back."""
    path = work_path(spark, "records")
    records.write_records(read_table(spark, tables_dir, "documents"), path)
    records.read_records(spark, path).write.parquet(f"{path}_index")
    index = records.token_starts(spark.read.parquet(f"{path}_index"))
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by 85 % common four-word shingles."""
    return group_join.overlap_components(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    left = suffixes.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 64-component vector's cluster after five rounds with 40 centroids."""
    return centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def infill_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle sample: its form, cuts and digests of the sample and of the text rebuilt from it."""
    samples = infill.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return samples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                          F.sha2(infill.original_text(), 256).alias("restored_sha256"))


def credentials_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each sure kind, and all spans."""
    found = credentials.find_credentials(read_table(spark, tables_dir, "documents"))
    sure = [kind for kind, _, is_sure, *_ in credentials.PARTS if is_sure]
    text = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, sure), F.sha2(text(F.filter("spans", lambda s: s["kind"].isin(sure))), 256).alias("base_sha256"), text("spans").alias("spans"))
