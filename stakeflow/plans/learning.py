"""Models and similarity search over profiles, rounds and crawls (Spark ML).

Feature extraction uses hashing (no vocabulary pass), training and scoring
are distributed Spark ML stages, and held-out rows are chosen by a hash of
the key, so a rerun picks the same rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, OneHotEncoder,
                                RegexTokenizer, StringIndexer, VectorAssembler)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.text import investor_list, trim_ws
from stakeflow.plans.common import distinct_rounds, latest_crawl
from stakeflow.plans.portfolio import dedup_org_profiles

# Share of labelled profiles held out for checking the sector model.
HELD_OUT_SHARE = 0.2
# Near-copy search: report pairs at or above this Jaccard similarity.
NEAR_COPY_MIN_SIMILARITY = 0.7


def _held_out(key) -> F.Column:
    u = (F.pmod(F.xxhash64(key, F.lit("held-out")), F.lit(10_000)) / F.lit(10_000.0))
    return u < F.lit(HELD_OUT_SHARE)


def sector_classifier(staged_holdings: DataFrame, org_profiles: DataFrame) -> DataFrame:
    """Predict each profile's sector from its description text.

    Labels come from portfolio companies with exactly one sector in the
    latest crawl; 20% of them are held out of training.  The holdings'
    sector is never a feature.
    """
    profiles = dedup_org_profiles(org_profiles).where(F.col("description").isNotNull())
    labels = (latest_crawl(staged_holdings).where(F.col("company_name").isNotNull()
                                                  & F.col("sector").isNotNull())
              .groupBy("company_name")
              .agg(F.count_distinct("sector").alias("_k"), F.min("sector").alias("label"))
              .where(F.col("_k") == 1).drop("_k"))
    data = (profiles.join(labels, "company_name", "left")
            .select("company_name", "label",
                    F.concat_ws(" ", "description", "short_description").alias("text"))
            .withColumn("held_out", F.col("label").isNotNull() & _held_out("company_name")))
    train = data.where(F.col("label").isNotNull() & ~F.col("held_out"))
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip")
    pipeline = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", minTokenLength=2),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=30, regParam=0.01),
    ])
    model = pipeline.fit(train)
    labels_seen = model.stages[0].labels
    scored = data
    for stage in model.stages[1:]:      # without the label indexer, which drops unseen sectors
        scored = stage.transform(scored)
    named = IndexToString(inputCol="prediction", outputCol="predicted_sector", labels=labels_seen)
    return named.transform(scored).select("company_name", "label", "held_out", "predicted_sector")


def words_of(text) -> F.Column:
    """Lower-cased words split on white space."""
    return F.filter(F.split(trim_ws(F.lower(text)), r"(?U)\s+"), lambda w: w != "")


def shingles(words) -> F.Column:
    """Set of runs of three consecutive words (all words if fewer).

    Built from three shifted slices zipped together, so no lambda refers to
    the word list itself (the optimizer would otherwise inline the list's
    computation into the per-element lambda).
    """
    n = F.size(words)
    m = F.greatest(n - 2, F.lit(1))
    pairs = F.zip_with(F.slice(words, 1, m), F.slice(words, 2, m), lambda a, b: F.concat_ws(" ", a, b))
    runs = F.zip_with(pairs, F.slice(words, 3, m), lambda ab, c: F.concat_ws(" ", ab, c))
    return F.when(n >= 3, F.array_distinct(runs)).otherwise(F.array(F.array_join(words, " ")))


def minhash_signature(shingle_set, num_hashes: int) -> F.Column:
    """MinHash signature: per seed, the least 64-bit hash over the set's members."""
    def seeded(seed):
        return lambda x: F.xxhash64(x, F.lit(seed))
    return F.array(*[F.array_min(F.transform(shingle_set, seeded(k))) for k in range(num_hashes)])


def near_duplicate_org_descriptions(org_profiles: DataFrame, bands: int = 12, rows: int = 3) -> DataFrame:
    """Pairs of profile lines whose descriptions are near copies.

    Banded MinHash: signatures of ``bands * rows`` hashes are cut into bands;
    two lines become candidates when any band matches exactly (probability
    1 - (1 - s^rows)^bands for similarity s, above 99.9% at s = 0.8 with the
    defaults).  Candidates are deduplicated across bands and their exact
    Jaccard similarity of shingle sets is computed; pairs below the
    threshold are dropped.  Everything runs as native expressions, a join on
    (band, bucket) and an aggregate.
    """
    docs = (org_profiles.where(F.col("description").isNotNull())
            .select("line_id", words_of("description").alias("_w"))
            .select("line_id", shingles(F.col("_w")).alias("sh"))
            .where(F.size("sh") > 0))
    signed = docs.select("line_id", minhash_signature(F.col("sh"), bands * rows).alias("sig"))
    keyed = signed.select("line_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice(F.col("sig"), b * rows + 1, rows)))).alias("band", "bucket"))
    a, b = keyed.alias("a"), keyed.alias("b")
    cand = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.line_id") < F.col("b.line_id")))
            .select(F.col("a.line_id").alias("line_id_a"), F.col("b.line_id").alias("line_id_b"))
            .distinct())
    sets = docs.select("line_id", "sh")
    pairs = (cand.join(sets.select(F.col("line_id").alias("line_id_a"), F.col("sh").alias("sa")), "line_id_a")
             .join(sets.select(F.col("line_id").alias("line_id_b"), F.col("sh").alias("sb")), "line_id_b"))
    sim = (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).cast("double")
    return (pairs.select("line_id_a", "line_id_b", sim.alias("similarity"))
            .where(F.col("similarity") >= NEAR_COPY_MIN_SIMILARITY))


def round_amount_imputation(funding_rounds: DataFrame, org_profiles: DataFrame) -> DataFrame:
    """Predict raised_amount_usd for rounds that lack it.

    A linear model on log(amount) learns from rounds with amounts, using the
    round type, year, number of investors and the company's profile (log
    funding total, employee band).  Rows: every round without an amount,
    with its prediction in whole dollars.
    """
    rounds = distinct_rounds(funding_rounds, ["company_name", "announced_on", "investment_type",
                                              "investor_names", "raised_amount_usd"])
    prof = dedup_org_profiles(org_profiles).select("company_name", "employee_count", "funding_total_usd")
    data = (rounds.join(prof, "company_name", "left")
            .select("round_id", "company_name", "announced_on",
                    F.coalesce(F.lower(trim_ws("investment_type")), F.lit("unknown")).alias("type"),
                    F.coalesce(F.year("announced_on"), F.lit(2010)).cast("double").alias("year"),
                    F.size(F.coalesce(investor_list("investor_names"), F.array())).cast("double").alias("investors"),
                    F.log1p(F.coalesce(F.col("funding_total_usd").cast("double"), F.lit(0.0))).alias("org_total"),
                    F.coalesce("employee_count", F.lit("unknown")).alias("band"),
                    F.log1p(F.col("raised_amount_usd").cast("double")).alias("y"),
                    "raised_amount_usd"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["type", "band"], outputCols=["type_i", "band_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_i", "band_i"], outputCols=["type_v", "band_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["type_v", "band_v", "year", "investors", "org_total"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="y", regParam=0.1, maxIter=50),
    ])
    model = pipeline.fit(data.where(F.col("y").isNotNull()))
    missing = model.transform(data.where(F.col("raised_amount_usd").isNull()))
    return missing.select("round_id", "company_name", "announced_on", F.col("type").alias("investment_type"),
                          F.round(F.expm1("prediction"), 0).cast("decimal(18,0)").alias("predicted_raised_usd"))


def exit_prediction(staged_holdings: DataFrame, funding_rounds: DataFrame) -> DataFrame:
    """Score current holdings of the latest crawl by the chance of exit by the next crawl.

    Training rows: pairs listed current in a crawl that has a next crawl;
    label 1 when the pair is listed divested (and not current) in the next.
    Features: months held, rounds announced by the crawl, sector and fund.
    """
    from stakeflow.plans.holdings import crawl_calendar
    h = staged_holdings.where(F.col("company_name").isNotNull() & F.col("fund").isNotNull())
    cal = crawl_calendar(staged_holdings)
    status = (h.groupBy("company_name", "fund", "crawl_date")
              .agg(F.max(F.col("listing") == "current").alias("cur"),
                   F.max(F.col("listing") == "divested").alias("div"),
                   F.min("sector").alias("sector"), F.min("entry").alias("entry")))
    cur = status.where("cur").join(cal, "crawl_date")
    nxt = status.select("company_name", "fund", F.col("crawl_date").alias("next_crawl"),
                        (F.col("div") & ~F.col("cur")).alias("exited"))
    per_day = (distinct_rounds(funding_rounds, ["company_name", "announced_on"])
               .groupBy("company_name", "announced_on").agg(F.count(F.lit(1)).alias("n")))
    # Only rounds announced by the day of the crawl are known at that crawl.
    known = (cur.select("company_name", "crawl_date").distinct().join(per_day, "company_name")
             .where(F.col("announced_on") <= F.col("crawl_date"))
             .groupBy("company_name", "crawl_date").agg(F.sum("n").alias("n_rounds")))
    months = (F.year("crawl_date") * 12 + F.month("crawl_date")
              - F.coalesce(F.substring("entry", 1, 4).try_cast("int") * 12
                           + F.substring("entry", 6, 2).try_cast("int"),
                           F.year("crawl_date") * 12 + F.month("crawl_date")))
    feats = (cur.join(known, ["company_name", "crawl_date"], "left")
             .select("company_name", "fund", "crawl_date", "next_crawl",
                     F.coalesce("sector", F.lit("unknown")).alias("sector_s"),
                     months.cast("double").alias("months_held"),
                     F.coalesce("n_rounds", F.lit(0)).cast("double").alias("n_rounds")))
    train = (feats.where(F.col("next_crawl").isNotNull())
             .join(nxt, ["company_name", "fund", "next_crawl"], "left")
             .withColumn("label", F.coalesce(F.col("exited"), F.lit(False)).cast("double")))
    latest = feats.where(F.col("next_crawl").isNull())
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["sector_s", "fund"], outputCols=["sector_i", "fund_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["sector_i", "fund_i"], outputCols=["sector_v", "fund_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["sector_v", "fund_v", "months_held", "n_rounds"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(latest)
    return scored.select("company_name", "fund", "months_held", "n_rounds",
                         vector_to_array("probability")[1].alias("exit_probability"))
