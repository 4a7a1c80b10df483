"""Learned models over the register, as Spark ML pipelines.

* Registration outcome: from what is known at filing (dates, codes, indicators, language,
  mark text, classes and parties), predict whether an application still pending ends
  registered or abandoned. Trained on decided applications with logistic regression.
* Class suggestion: from an application's goods and services text, suggest Nice classes.
  A multinomial naive Bayes model over hashed term counts is trained in one aggregation
  pass over (text, class) pairs; suggestions are the top classes by posterior.

Feature building is DataFrame work (joins and aggregations per application); training
and scoring are distributed by Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import FeatureHasher, HashingTF, OneHotEncoder, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marklake.functions.periods import year_of
from marklake.operators.analytics import class_masks
from marklake.operators.state import latest_records
from marklake.schemas import WIPO_PENDING_CODES
from marklake.workspace import checkpoint_root, stored

OUTCOME_CODES = ("mark_type_code", "legislation_description_code", "trademark_class_code")
OUTCOME_NUMERIC = (
    "filing_year",
    "filing_month",
    "french",
    "text_length",
    "has_text",
    "foreign_application",
    "used_in_canada",
    "proposed_use",
    "n_class_rows",
    "n_classes",
    "n_parties",
    "n_agents",
    "domestic_owner",
)


def outcome_features(
    application_main: DataFrame, cipo_classification: DataFrame, interested_party: DataFrame
) -> DataFrame:
    """One row per application: filing-time features and the outcome label (NULL while pending).

    Label 1.0 = registered (a registration date), 0.0 = abandoned (an abandonment date and
    no registration). ``pending`` tells applications still in examination from closed ones
    without dates. Status codes and later life-cycle dates are never features.
    """
    apps = latest_records(application_main)
    classes = class_masks(cipo_classification).select(
        "application_number", F.bit_count("mask").cast("double").alias("n_classes")
    )
    class_rows = cipo_classification.groupBy("application_number").agg(
        F.count(F.lit(1)).cast("double").alias("n_class_rows")
    )
    owner = F.col("party_type_code").isin(1, 2)
    parties = interested_party.groupBy("application_number").agg(
        F.count(F.lit(1)).cast("double").alias("n_parties"),
        F.countDistinct("agent_number").cast("double").alias("n_agents"),
        F.max(F.when(owner & (F.lower(F.trim("party_country_code")) == "ca"), 1.0).otherwise(0.0)).alias(
            "domestic_owner"
        ),
    )

    def flag(col: str):
        return F.coalesce(F.col(col).cast("double"), F.lit(-1.0))

    base = apps.select(
        "application_number",
        F.coalesce(F.col("wipo_status_code").isin(*WIPO_PENDING_CODES), F.lit(False)).alias("pending"),
        F.coalesce(year_of("filing_date").cast("double"), F.lit(0.0)).alias("filing_year"),
        F.coalesce(F.month("filing_date").cast("double"), F.lit(0.0)).alias("filing_month"),
        F.coalesce((F.lower(F.trim("application_language_code")) == "fr").cast("double"), F.lit(0.0)).alias("french"),
        F.coalesce(F.length("mark_verbal_element_text").cast("double"), F.lit(0.0)).alias("text_length"),
        F.col("mark_verbal_element_text").isNotNull().cast("double").alias("has_text"),
        flag("foreign_application_indicator").alias("foreign_application"),
        flag("used_in_canada_indicator").alias("used_in_canada"),
        flag("proposed_use_in_canada_indicator").alias("proposed_use"),
        *[(F.coalesce(F.col(c).cast("int"), F.lit(-1)) + F.lit(129)).alias(f"{c}_idx") for c in OUTCOME_CODES],
        F.when(F.col("registration_date").isNotNull(), F.lit(1.0))
        .when(F.col("application_abandoned_date").isNotNull(), F.lit(0.0))
        .alias("label"),
    )
    out = base.join(classes, "application_number", "left").join(class_rows, "application_number", "left")
    out = out.join(parties, "application_number", "left")
    return out.fillna(0.0, subset=["n_classes", "n_class_rows", "n_parties", "n_agents", "domestic_owner"])


def outcome_pipeline() -> Pipeline:
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in OUTCOME_CODES],
        outputCols=[f"{c}_vec" for c in OUTCOME_CODES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=list(OUTCOME_NUMERIC) + [f"{c}_vec" for c in OUTCOME_CODES], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[encoder, assembler, model])


def train_outcome_model(features: DataFrame) -> PipelineModel:
    """Fits the outcome pipeline on the decided applications."""
    return outcome_pipeline().fit(features.where(F.col("label").isNotNull()))


def registration_outcome_model(
    application_main: DataFrame, cipo_classification: DataFrame, interested_party: DataFrame
) -> DataFrame:
    """Trains on decided applications and scores every pending one.

    Returns application_number, probability_registered and predicted_outcome.
    """
    checkpoint_root(application_main.sparkSession)
    # Training makes many passes: a reliable checkpoint keeps them off the source scans and
    # survives a lost executor.
    features = outcome_features(application_main, cipo_classification, interested_party).checkpoint()
    model = train_outcome_model(features)
    pending = features.where(F.col("label").isNull() & F.col("pending"))
    scored = model.transform(pending)
    return scored.select(
        "application_number",
        vector_to_array("probability")[1].alias("probability_registered"),
        F.when(F.col("prediction") == 1.0, F.lit("registered")).otherwise(F.lit("abandoned")).alias(
            "predicted_outcome"
        ),
    )


def goods_texts(application_main: DataFrame) -> DataFrame:
    """One row per application with goods and services text (first non-NULL text by value)."""
    return (
        application_main.where(F.col("classification_term_english_description").isNotNull())
        .groupBy("application_number")
        .agg(F.min("classification_term_english_description").alias("goods_text"))
    )


def class_labels(cipo_classification: DataFrame) -> DataFrame:
    """Distinct (application_number, valid Nice class) pairs."""
    return (
        cipo_classification.where(
            F.col("application_number").isNotNull() & F.col("nice_classification_code").between(0, 45)
        )
        .select("application_number", F.col("nice_classification_code").cast("double").alias("label"))
        .distinct()
    )


def text_features() -> Pipeline:
    tokens = RegexTokenizer(inputCol="goods_text", outputCol="tokens", pattern="[^\\p{L}\\p{N}]+", toLowercase=True)
    counts = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16)
    return Pipeline(stages=[tokens, counts])


class ClassModel:
    """A fitted class suggester: term hashing, naive Bayes, and the class each posterior
    position stands for (the model numbers the classes seen in training in ascending order)."""

    def __init__(self, featurizer: PipelineModel, model, classes: list[int]):
        self.featurizer = featurizer
        self.model = model
        self.classes = classes


def train_class_model(texts: DataFrame, labels: DataFrame) -> ClassModel:
    """Fits term hashing and a multinomial naive Bayes over (application text, class) pairs."""
    featurizer = text_features().fit(texts)
    examples = featurizer.transform(texts.join(labels, "application_number"))
    model = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0).fit(examples)
    # At most 46 distinct classes: a bounded list, collected once.
    classes = sorted(int(r[0]) for r in examples.select("label").distinct().collect())
    return ClassModel(featurizer, model, classes)


def suggest_classes(fitted: ClassModel, texts: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` classes per application by posterior, with position and probability."""
    scored = fitted.model.transform(fitted.featurizer.transform(texts))
    codes = F.array(*[F.lit(c) for c in fitted.classes])
    probs = vector_to_array("probability")
    ranked = F.slice(
        F.sort_array(
            F.transform(probs, lambda p, i: F.struct((-p).alias("neg"), i.alias("code"), p.alias("probability"))),
        ),
        1,
        k,
    )
    return scored.select("application_number", F.posexplode(ranked).alias("pos", "s")).select(
        "application_number",
        (F.col("pos") + 1).cast("bigint").alias("position"),
        F.get(codes, F.col("s.code")).cast("tinyint").alias("nice_classification_code"),
        F.col("s.probability").alias("probability"),
    )


def class_suggestion_model(application_main: DataFrame, cipo_classification: DataFrame, k: int = 3) -> DataFrame:
    """Trains on applications with text and classes; suggests ``k`` classes for every text."""
    checkpoint_root(application_main.sparkSession)
    texts = goods_texts(application_main).checkpoint()
    return suggest_classes(train_class_model(texts, class_labels(cipo_classification)), texts, k)


def examined_features() -> Pipeline:
    """Filing attributes, the applicant's agent and the goods text of an examined application."""
    categories = ["month", "year", "mark_type_code", "language", "used", "foreign", "agent", "n_classes"]
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=categories, outputCol="attributes", categoricalCols=categories, numFeatures=1 << 12),
            RegexTokenizer(inputCol="goods", outputCol="tokens", pattern="[^\\p{L}\\p{N}]+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="terms", numFeatures=1 << 12, binary=True),
            FeatureHasher(inputCols=["class_1", "class_2", "class_3"], outputCol="classes", numFeatures=1 << 8),
            VectorAssembler(inputCols=["attributes", "terms", "classes"], outputCol="features"),
            LogisticRegression(labelCol="label", maxIter=40, regParam=0.02),
        ]
    )


def outcome_backtest(examined: DataFrame, split_day: str, folder: str) -> DataFrame:
    """Probability of registration of applications decided from ``split_day`` on.

    The model learns from earlier decisions only and is stored under ``folder``. Missing
    attributes are a value of their own.
    """

    def text(value: Column | str) -> Column:
        return F.coalesce((F.col(value) if isinstance(value, str) else value).cast("string"), F.lit("none"))

    rows = examined.where(F.col("decision_date").isNotNull() & F.col("wipo_status_code").isNotNull()).select(
        "application_number",
        "decision_date",
        (F.col("wipo_status_code") == 7).cast("double").alias("label"),
        text(F.month("filing_date")).alias("month"),
        text(F.year("filing_date")).alias("year"),
        text("mark_type_code").alias("mark_type_code"),
        text(F.lower(F.trim("application_language_code"))).alias("language"),
        text("used_in_canada_indicator").alias("used"),
        text("foreign_application_indicator").alias("foreign"),
        text(F.col("agent_number").isNotNull()).alias("agent"),
        text(F.size("nice_classification_codes")).alias("n_classes"),
        *[text(F.get("nice_classification_codes", F.lit(i))).alias(f"class_{i + 1}") for i in range(3)],
        F.coalesce("goods_text", F.lit("")).alias("goods"),
    )
    rows = stored(rows, "outcome_backtest")
    day = F.lit(split_day).cast("date")
    model = examined_features().fit(rows.where(F.col("decision_date") < day))
    model.write().save(f"{folder}/model")
    scored = model.transform(rows.where(F.col("decision_date") >= day))
    return scored.select(
        "application_number", (F.col("label") == 1).alias("registered"), vector_to_array("probability")[1].alias("probability")
    )


def class_suggestion_backtest(examined: DataFrame, split_day: str, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` likeliest classes of applications filed from ``split_day`` on, from their goods text.

    The model learns from earlier filings only and is stored under ``folder``.
    """
    rows = stored(examined.where(F.col("filing_date").isNotNull() & F.col("goods_text").isNotNull()), "class_suggestion_backtest")
    day = F.lit(split_day).cast("date")
    known = rows.where(F.col("filing_date") < day)
    examples = known.select("goods_text", F.explode("nice_classification_codes").alias("code")).where("code is not null")
    tokens = RegexTokenizer(inputCol="goods_text", outputCol="tokens", pattern="[^\\p{L}\\p{N}]+", toLowercase=True)
    terms = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 13)
    stages = [tokens, terms, LogisticRegression(labelCol="label", regParam=0.01, maxIter=40)]
    model = Pipeline(stages=stages).fit(examples.withColumn("label", F.col("code").cast("double")))
    model.write().save(f"{folder}/model")

    # At most 46 distinct classes: a bounded list, collected once.
    seen = sorted(r["code"] for r in examples.select("code").distinct().collect())
    chances = [F.struct((-vector_to_array("probability")[code]).alias("less"), F.lit(code).cast("tinyint").alias("code")) for code in seen]
    best = F.slice(F.array_sort(F.array(*chances)), 1, k)["code"]
    scored = model.transform(rows.where(F.col("filing_date") >= day))
    return scored.select("application_number", best.alias("suggested"), F.col("nice_classification_codes").alias("actual"))
