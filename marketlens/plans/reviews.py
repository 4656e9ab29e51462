"""Review jobs: scraped German reviews parsed into typed rows, enriched with
sentiment incrementally, rated by a learned model and summarised by brand."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.calendar import parse_long_dates
from marketlens.operators.cleaning import drop_header_rows
from marketlens.operators.enrich import enrich_incremental
from marketlens.operators.joins import latest_per_key
from marketlens.operators.windows import top_n_per_group
from marketlens.plans.products import listing_hierarchy_of
from marketlens.sources.io import load_table

# A small German sentiment lexicon: word and polarity.
SENTIMENT_WORDS = {
    "hervorragend": 1.0, "ausgezeichnet": 1.0, "köstlich": 1.0, "perfekt": 1.0, "wunderbar": 1.0,
    "großartig": 1.0, "empfehlenswert": 0.8, "empfehlen": 0.8, "super": 0.8, "top": 0.8, "prima": 0.8,
    "lecker": 0.6, "gut": 0.5, "schön": 0.5, "genuss": 0.5, "günstig": 0.3, "schnell": 0.2,
    "enttäuscht": -1.0, "ungenießbar": -1.0, "fälschung": -1.0, "kaputt": -1.0, "schlecht": -0.8,
    "ausgelaufen": -0.8, "teuer": -0.5, "leider": -0.5, "nicht": -0.3,
}
# German to English glossary for the lexicon and common review words.
GLOSSARY = {
    "hervorragend": "excellent", "ausgezeichnet": "excellent", "köstlich": "delicious", "perfekt": "perfect",
    "wunderbar": "wonderful", "großartig": "great", "empfehlenswert": "recommendable", "empfehlen": "recommend",
    "lecker": "tasty", "gut": "good", "schön": "nice", "genuss": "pleasure", "günstig": "cheap",
    "schnell": "fast", "enttäuscht": "disappointed", "ungenießbar": "inedible", "fälschung": "fake",
    "kaputt": "broken", "schlecht": "bad", "ausgelaufen": "leaked", "teuer": "expensive", "leider": "sadly",
    "nicht": "not", "und": "and", "sehr": "very", "der": "the", "die": "the", "das": "the", "ist": "is",
    "flasche": "bottle", "geschenk": "gift", "preis": "price", "lieferung": "delivery", "geschmack": "taste",
    "nase": "nose", "abgang": "finish", "gaumen": "palate", "süß": "sweet", "mild": "mild", "weich": "smooth",
    "rauchig": "smoky", "würzig": "spicy", "frucht": "fruit", "honig": "honey", "eiche": "oak",
    "vanille": "vanilla", "verpackung": "packaging", "angekommen": "arrived", "wieder": "again",
    "kaufen": "buy", "lang": "long", "kurz": "short", "klar": "clear", "blumig": "floral", "eis": "ice",
    "abend": "evening", "freund": "friend", "pur": "neat", "ölig": "oily", "karamell": "caramel",
    "trocken": "dry", "zu": "too",
}

HELD_OUT_ENDINGS = "0123456"
SCORE_SCHEMA = "score double, magnitude double, translation string"


def parse_reviews(pages: DataFrame) -> DataFrame:
    """Typed review fields, one row per scraped row (header lines dropped)."""
    rows = drop_header_rows(pages, "asin")
    rows = parse_long_dates(rows, "date")
    lead = F.regexp_extract(F.trim("helpful_vote"), "^([0-9]+)", 1).try_cast("int")
    vote = F.trim("helpful_vote")
    likes = (F.when(F.col("helpful_vote").isNull(), 0).when(lead > 0, lead).when(vote != "", 1).otherwise(0))
    verified = F.when(F.col("verified_buy").isNotNull() & (F.col("verified_buy") != "null"), 1).otherwise(0)
    return rows.select(
        "id_review", "asin", "review_date", "day", "month", "year",
        F.substring("rating", 1, 1).try_cast("int").alias("rating"), likes.cast("int").alias("likes"),
        verified.alias("verified_buy"), "review_title", "review_body", "author_url")


def one_per_review(parsed: DataFrame) -> DataFrame:
    """One row per review id: the copy with most likes, then the greatest body."""
    carry = ["asin", "review_date", "day", "month", "year", "rating", "verified_buy", "review_title"]
    return latest_per_key(parsed, ["id_review"], ["likes", "review_body", *carry], carry)


def review_report_of(pages: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Parsed reviews with the listing's hierarchy."""
    reviews = one_per_review(parse_reviews(pages).drop("author_url"))
    joined = reviews.join(hierarchy.select("asin", "prodh4_description", "brand_partner"), "asin", "left")
    return joined.select("id_review", "asin", "review_date", "day", "month", "year", "rating", "likes",
                         "verified_buy", "review_title", "review_body", "prodh4_description", "brand_partner")


def _hierarchy(spark: SparkSession, base: str) -> DataFrame:
    return listing_hierarchy_of(load_table(spark, base, "listing_barcodes"), load_table(spark, base, "product_catalog"),
                                load_table(spark, base, "material_barcodes"), load_table(spark, base, "material_master"))


def review_report(spark: SparkSession, base: str) -> DataFrame:
    """Typed reviews with product hierarchy."""
    return review_report_of(load_table(spark, base, "review_pages"), _hierarchy(spark, base))


def review_rating_monthly_of(report: DataFrame) -> DataFrame:
    """Review count, mean stars, verified share and likes per owner, brand and month."""
    rows = report.filter(F.col("review_date").isNotNull())
    return (rows.groupBy("brand_partner", "prodh4_description", "year", "month")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"),
                 F.avg("verified_buy").alias("verified_share"), F.sum("likes").cast("bigint").alias("likes")))


def review_rating_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly review reputation per brand."""
    return review_rating_monthly_of(review_report(spark, base))


def complaint_words_of(report: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` words of each brand that are most typical of its bad reviews (one or two stars) against its good ones.

    A word counts once a review.  Counts of one are added on both sides, so that words never seen in good reviews compare too.
    """
    def words(text):
        return F.transform(F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(r"(\p{L}+)")), F.lower)

    bad, good = F.col("rating").isin(1, 2), F.col("rating").isin(4, 5)
    said = (report.filter(bad | good)
            .select(F.col("prodh4_description").alias("brand"), bad.alias("bad"),
                    F.explode(F.array_distinct(F.concat(words("review_title"), words("review_body")))).alias("word")))
    counts = (said.groupBy("brand", "word").agg(F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews"))
              .filter("bad_reviews > 0"))
    typical = (F.col("bad_reviews") + 1) / (F.col("good_reviews") + 1)
    ranked = top_n_per_group(counts, ["brand"], [typical.desc(), F.col("bad_reviews").desc(), F.col("word")], n, "word")
    return ranked.select("brand", "rank", "word", "bad_reviews", "good_reviews")


def review_complaints(spark: SparkSession, base: str) -> DataFrame:
    """What customers complain about: the words that set each brand's bad reviews apart."""
    return complaint_words_of(review_report(spark, base))


def reviewer_reach_of(report: DataFrame, pages: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact review count and approximate distinct authors per listing and year."""
    authors = pages.filter(F.col("author_url").isNotNull()).select("id_review", "author_url").distinct()
    rows = report.filter(F.col("review_date").isNotNull()).select("id_review", "asin", "year").join(
        authors, "id_review")
    return (rows.groupBy("asin", "year")
            .agg(F.count_distinct("id_review").alias("reviews"),
                 F.approx_count_distinct("author_url", rsd).alias("reviewers")))


def approx_reviewer_reach(spark: SparkSession, base: str) -> DataFrame:
    """Approximate reviewer reach per listing and year."""
    return reviewer_reach_of(review_report(spark, base), load_table(spark, base, "review_pages"))


# ---------------------------------------------------------------- sentiment


def _words(text: pd.Series) -> pd.Series:
    return text.fillna("").str.lower().str.findall(r"[a-zäöüß]+")


def lexicon_scorer(text: pd.Series) -> pd.DataFrame:
    """A deterministic batch scorer: lexicon sentiment and a glossary word translation.

    ``score`` is the mean polarity of the lexicon words found (0 when none),
    ``magnitude`` the sum of their absolute polarities, ``translation`` the
    words mapped through the glossary, unknown words kept.  Empty text fails
    (all NULL).
    """
    words = _words(text)
    pol = words.map(lambda ws: [SENTIMENT_WORDS[w] for w in ws if w in SENTIMENT_WORDS])
    score = pol.map(lambda p: float(sum(p) / len(p)) if p else 0.0)
    magnitude = pol.map(lambda p: float(sum(abs(x) for x in p)))
    translation = words.map(lambda ws: " ".join(GLOSSARY.get(w, w) for w in ws))
    empty = words.map(len) == 0
    out = pd.DataFrame({"score": score, "magnitude": magnitude, "translation": translation})
    out.loc[empty.values, ["score", "magnitude", "translation"]] = None
    return out


def _literal_map(pairs: dict):
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


def sentiment_of(report: DataFrame) -> DataFrame:
    """Sentiment score, magnitude and English gloss per review, computed row by row in Spark.

    The body's words are looked up in the lexicon and glossary (fixed-size
    literal maps) with higher-order array functions, so each review is scored
    where it is read: no shuffle and no regrouping of words.  A review without
    words gets NULL scores and gloss.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce("review_body", F.lit(""))), F.lit("([a-zäöüß]+)"), 1)
    lexicon = _literal_map(SENTIMENT_WORDS)
    glossary = _literal_map(GLOSSARY)
    polarities = F.filter(F.transform("_words", lambda w: F.try_element_at(lexicon, w)), lambda p: p.isNotNull())
    total = F.aggregate("_pol", F.lit(0.0), lambda acc, p: acc + p)
    magnitude = F.aggregate("_pol", F.lit(0.0), lambda acc, p: acc + F.abs(p))
    has_words = F.size("_words") > 0
    scored = (report.select("id_review", "asin", words.alias("_words"))
              .withColumn("_pol", polarities)
              .select("id_review", "asin",
                      F.when(has_words, F.when(F.size("_pol") > 0, total / F.size("_pol")).otherwise(F.lit(0.0)))
                      .alias("score"),
                      F.when(has_words, magnitude).alias("magnitude"),
                      F.when(has_words, F.array_join(
                          F.transform("_words", lambda w: F.coalesce(F.try_element_at(glossary, w), w)), " "))
                      .alias("translation")))
    return scored


def review_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment and English gloss per review."""
    return sentiment_of(review_report(spark, base))


def enrich_reviews(report: DataFrame, state_path: str, scorer=lexicon_scorer) -> DataFrame:
    """Score only reviews missing from the state table; returns the state after the run."""
    return enrich_incremental(report, state_path, "id_review", "review_body", scorer, SCORE_SCHEMA)


def review_enrichment(spark: SparkSession, base: str, state_path: str | None = None) -> DataFrame:
    """Incremental review enrichment into an append-only state table.

    Without ``state_path`` the state lives in a folder kept for this source
    under the session's checkpoint folder, so a rerun resumes from it.
    """
    if state_path is None:
        from marketlens.session import job_dir

        state_path = os.path.join(job_dir(spark, "review_enrichment", base), "state")
    return enrich_reviews(review_report(spark, base), state_path)


# ---------------------------------------------------------------- rating model


def rating_text():
    """Review wording as the model sees it: title and body, trimmed and lower-cased."""
    return F.lower(F.trim(F.concat_ws(" ", F.coalesce("review_title", F.lit("")),
                                      F.coalesce("review_body", F.lit("")))))


def train_rating_model(train: DataFrame, num_features: int = 1 << 14):
    """Fit a TF-IDF + multinomial logistic regression pipeline on star ratings."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer

    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern="[^a-zäöüß]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=1),
        LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial", maxIter=30,
                           regParam=0.01, elasticNetParam=0.0),
    ])
    return pipeline.fit(train.withColumn("_text", rating_text()).withColumn("_label", F.col("rating").cast("double")))


def rating_predictions(report: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on reviews whose id does not end in 0-6, predict the held-out ones."""
    rated = report.filter(F.col("rating").between(1, 5))
    held = F.substring("id_review", -1, 1).isin(*list(HELD_OUT_ENDINGS))
    model = train_rating_model(rated.filter(~held))
    if model_path is not None:
        model.write().overwrite().save(model_path)
    scored = model.transform(rated.filter(held).withColumn("_text", rating_text()))
    return scored.select("id_review", "rating",
                         F.least(F.greatest(F.col("prediction").cast("int"), F.lit(1)), F.lit(5))
                         .alias("predicted_rating"))


def review_rating_model(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Held-out star-rating predictions of a model trained on review wording.

    The fitted pipeline is stored in ``<out_dir>/model`` and the predictions in
    ``<out_dir>/predictions`` (both replaced on every run); the result is read
    from the stored predictions.
    """
    if out_dir is None:
        from marketlens.session import job_dir

        out_dir = job_dir(spark, "review_rating_model", base)
    predictions = rating_predictions(review_report(spark, base), os.path.join(out_dir, "model"))
    path = os.path.join(out_dir, "predictions")
    predictions.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
