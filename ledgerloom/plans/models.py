"""Learned and statistical views of transactions: merchants, categories,
type clusters, spending forecasts and payment anomaly scores.

These have no single right answer; each states its method. All work runs on
Spark: the text models train Spark ML estimators on distinct (type, amount
pattern) rows weighted by their counts, so the training set grows with the
variety of the data, not its volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import statement_day
from ledgerloom.plans.accounts import account_transactions_deduplicated, variant_key
from ledgerloom.plans.common import dated_account_transactions, materialize, transactions
from ledgerloom.sources.storage import saved

# Keywords that mark a spending category, in Hebrew and English, matched as
# whole words in the lower-cased transaction type; a Hebrew word may carry a
# prefix letter. The first matching rule wins.
CATEGORY_KEYWORDS = [
    ("salary", ["משכורת", "salary", "payroll"]),
    ("housing", ["משכנתא", "ארנונה", "שכר דירה", "mortgage", "rent"]),
    ("utilities", ["חשמל", "מים", "גז", "electricity", "water"]),
    ("insurance", ["ביטוח", "insurance"]),
    ("fees", ["עמלת", "עמלה", "fee", "commission"]),
    ("interest", ["ריבית", "interest"]),
    ("tax", ["מס", "tax"]),
    ("cash", ["כספומט", "atm", "cash"]),
    ("loan", ["הלוואה", "loan"]),
    ("card", ["כרטיס אשראי", "card purchase", "pos"]),
    ("groceries", ["סופר", "מאפיית", "market", "supermarket", "grocery", "bakery"]),
    ("eating_out", ["קפה", "מסעדת", "café", "cafe", "restaurant"]),
    ("car", ["מוסך", "garage"]),
    ("shopping", ["חנות", "store", "shop", "online"]),
    ("pharmacy", ["פארם", "pharm", "pharmacy"]),
    ("income", ["dividend", "refund", "החזר", "קצבה", "הפקדת", "deposit"]),
    ("standing_order", ["הוראת קבע", "standing order", "direct debit"]),
    ("transfer", ["העברה", "transfer"]),
]

# Wording that names a kind of transaction; a merchant or counterparty may follow it.
OPENINGS = [
    "ATM withdrawal", "card purchase", "cash deposit", "cheque paid", "direct debit", "dividend", "interest",
    "loan repayment", "online payment", "POS", "refund", "salary", "service fee", "standing order",
    "transfer from", "transfer in", "transfer out", "transfer to",
    "ארנונה", "הוראת קבע", "החזר מס", "הפקדת שיק", "העברה לחשבון אחר", "העברה מחשבון אחר", "חיוב ביטוח",
    "חיוב ריבית", "חשמל", "משיכה מכספומט", "משכורת", "עמלת העברה", "עמלת ניהול חשבון", "קצבה", "ריבית זכות",
    "תשלום כרטיס אשראי", "תשלום מס", "תשלום משכנתא",
]

# Words that banks add to describe a booking; two in a row are no name.
BOOKING_WORDS = ["batch", "invoice", "payment", "reference", "settlement", "חשבונית", "ספק", "עבור", "תשלום"]


def _keyword_category(key: Column) -> Column:
    rule = None
    for category, words in CATEGORY_KEYWORDS:
        pattern = "(^|\\s)(" + "|".join(f"[ובהלכמש]?{w}" if w[0] >= "א" else w for w in words) + ")(\\s|$)"
        test = key.rlike(pattern)
        rule = F.when(test, F.lit(category)) if rule is None else rule.when(test, F.lit(category))
    return rule


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _amount_pattern(rows: DataFrame) -> DataFrame:
    """Direction and order of magnitude of each transaction's amount."""
    received, paid = F.col("amount_received"), F.col("amount_paid")
    size = F.when(_finite(received) & _finite(paid), F.abs(received - paid)).otherwise(F.lit(0.0))
    return rows.withColumns(
        {
            "direction": F.when(received > paid, "in").otherwise("out"),
            "magnitude": F.floor(F.log10(size + F.lit(1.0))).cast("int"),
        }
    )


def category_patterns(rows: DataFrame) -> DataFrame:
    """Distinct (type key, direction, magnitude) patterns with their row counts and rule labels."""
    keyed = _amount_pattern(rows).withColumn("key", variant_key(F.col("transaction_type")))
    return (
        keyed.groupBy("key", "direction", "magnitude")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .withColumn("rule", _keyword_category(F.col("key")))
        .withColumn("incoming", (F.col("direction") == "in").cast("double"))
        .withColumn("size", F.col("magnitude").cast("double"))
    )


def fit_category_model(labelled: DataFrame, max_iter: int = 30):
    """Fit the category classifier on patterns that carry a rule label."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="rule", outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="key", outputCol="words", pattern="\\s+", minTokenLength=1),
            HashingTF(inputCol="words", outputCol="word_features", numFeatures=1 << 14),
            VectorAssembler(inputCols=["word_features", "incoming", "size"], outputCol="features"),
            LogisticRegression(maxIter=max_iter, regParam=0.01, weightCol="weight", family="multinomial"),
        ]
    )
    return pipeline.fit(labelled)


def predict_categories(model, patterns: DataFrame) -> DataFrame:
    """Patterns with the model's category (``predicted``) and its probability."""
    names = model.stages[0].labelsArray[0]
    # The indexer needs a label on every row; a placeholder stands in where no
    # rule applies, and only the prediction is used.
    to_score = patterns.withColumn("_rule", F.col("rule")).withColumn("rule", F.coalesce("rule", F.lit(names[0])))
    predicted = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("prediction").cast("int") + 1)
    return (
        model.transform(to_score)
        .withColumn("predicted", predicted)
        .withColumn("confidence", F.array_max(vector_to_array("probability")))
        .withColumn("rule", F.col("_rule"))
        .drop("_rule")
    )


def transaction_category_model(
    spark: SparkSession, tables_dir: str, max_iter: int = 30, min_confidence: float = 0.5
) -> DataFrame:
    """A spending category per transaction, from keyword rules and a classifier.

    Keyword rules label the types they recognise; a multinomial logistic
    regression over hashed words of the type, the direction and the size of
    the amount learns from those labels and assigns a category to the rest.
    Where the model is less sure than ``min_confidence``, the category is
    ``other``.
    """
    rows = _amount_pattern(transactions(spark, tables_dir)).withColumn("key", variant_key(F.col("transaction_type")))
    patterns = materialize(category_patterns(transactions(spark, tables_dir)))
    model = fit_category_model(patterns.where(F.col("rule").isNotNull()), max_iter)
    chosen = predict_categories(model, patterns).select(
        "key",
        "direction",
        "magnitude",
        F.coalesce("rule", F.when(F.col("confidence") >= min_confidence, F.col("predicted")), F.lit("other")).alias("category"),
        F.when(F.col("rule").isNotNull(), F.lit("rule")).otherwise(F.lit("model")).alias("source"),
        "confidence",
    )
    # Only the patterns are held in memory; the transactions stream past them unsorted.
    return rows.join(chosen.hint("shuffle_hash"), ["key", "direction", "magnitude"], "left").select(
        "export_id", "line_no", "account_id", "transaction_type", "category", "source", "confidence"
    )


def with_merchant(types: DataFrame, openings: Sequence[str] = OPENINGS) -> DataFrame:
    """Add ``generic_part`` and ``merchant_name``, each null where a transaction type has none.

    Quotes around names, direction marks and unusual spaces are removed first.
    ``generic_part`` is the longest of ``openings`` that the text starts with;
    the name is what follows, up to a second, quoted name or a run of booking
    words such as "invoice batch settlement".
    """
    clean = F.regexp_replace("transaction_type", r"[\u200e\u200f\u202a-\u202e\u2066-\u2069]", "")
    clean = F.regexp_replace(clean, r"\p{IsWhite_Space}+", " ")
    # A quote inside a word, as in Hebrew abbreviations, belongs to it.
    clean = F.btrim(clean, F.lit(' "'))
    longest_first = "|".join(sorted(openings, key=len, reverse=True))
    generic = F.regexp_extract(F.col("_clean"), rf"(?iu)^({longest_first})(?![^ \"])", 1)
    booking = "|".join(BOOKING_WORDS)
    name = F.btrim(F.substring(F.col("_clean"), F.length("generic_part") + 1, F.length("_clean")), F.lit(' "'))
    name = F.regexp_replace(name, r'(?s) ".*$', "")
    name = F.regexp_replace(name, rf"(?isu)(^| )({booking}) ({booking})( .*)?$", "")
    return (
        types.withColumn("_clean", clean)
        .withColumn("generic_part", generic)
        .withColumn("merchant_name", F.nullif(F.btrim(name, F.lit(' "')), F.lit("")))
        .withColumn("generic_part", F.nullif("generic_part", F.lit("")))
        .drop("_clean")
    )


def merchant_name_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each distinct transaction type into generic wording and a merchant name."""
    types = (
        transactions(spark, tables_dir)
        .where(F.col("transaction_type") != "")
        .groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("transactions"), F.count_distinct("account_id").alias("accounts"))
    )
    return with_merchant(types).select("transaction_type", "generic_part", "merchant_name", "transactions", "accounts")


def payee_key(name: Column) -> Column:
    """A name without case, punctuation and legal form, so that spellings of one payee agree."""
    name = F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{N} ]", "")
    return F.btrim(F.regexp_replace(name, r"( (ltd|inc|llc|בעמ))+ *$", ""))


def transaction_type_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster distinct transaction types by payee, or by their wording where they name none.

    There are as many clusters as payees and wordings. ``cluster_id`` is a hash
    of the payee, so it stays the same when more data arrives; the label is the
    commonest type of the cluster.
    """
    types = transactions(spark, tables_dir).groupBy("transaction_type").agg(F.count(F.lit(1)).alias("transactions"))
    wording = F.struct(F.lit("wording"), payee_key(F.coalesce("generic_part", F.lit(""))))
    payee = F.struct(F.lit("payee"), payee_key(F.col("merchant_name")))
    cluster = F.when(F.col("merchant_name").isNull(), F.xxhash64(wording)).otherwise(F.xxhash64(payee))
    assigned = materialize(
        with_merchant(types).select("transaction_type", "transactions", cluster.alias("cluster_id"))
    )
    labels = assigned.groupBy("cluster_id").agg(
        F.max_by("transaction_type", F.struct("transactions", "transaction_type")).alias("cluster_label"),
        F.sum("transactions").alias("cluster_transactions"),
    )
    return assigned.join(labels, "cluster_id").select(
        "transaction_type", "cluster_id", "cluster_label", "transactions", "cluster_transactions"
    )


def account_spend_forecast(spark: SparkSession, tables_dir: str, smoothing: float = 0.5) -> DataFrame:
    """Next month's money paid per account, by exponential smoothing of its monthly history.

    Months without payments count as zero between the account's first and last
    month of activity. The forecast is the exponentially weighted mean of the
    monthly totals, the most recent month weighing most. A transaction that
    several files repeat counts once.
    """
    rows = account_transactions_deduplicated(spark, tables_dir).withColumn("day", statement_day(F.col("date")))
    # A filter on the rows would move down to the statement lines and read their fields
    # several times over; months without a usable payment are dropped after the sum.
    usable = F.col("day").isNotNull() & _finite(F.col("amount_paid"))
    monthly = materialize(
        rows.groupBy("account_id", F.trunc("day", "month").alias("month"))
        .agg(F.sum(F.when(usable, F.col("amount_paid") * F.col("copies"))).alias("paid"))
        .where(F.col("paid").isNotNull())
    )
    spans = monthly.groupBy("account_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = spans.select(
        "account_id", "last", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    filled = calendar.join(monthly, ["account_id", "month"], "left").withColumn("paid", F.coalesce("paid", F.lit(0.0)))
    back = F.months_between("last", "month").cast("int")
    weight = F.lit(smoothing) * F.pow(F.lit(1.0 - smoothing), back)
    forecast = filled.groupBy("account_id", "last").agg(
        (F.sum(F.col("paid") * weight) / F.sum(weight)).alias("forecast_paid"),
        F.count(F.lit(1)).cast("int").alias("history_months"),
        F.sum(F.when(back == 0, F.col("paid"))).alias("last_month_paid"),
    )
    return forecast.select(
        "account_id",
        F.date_format(F.add_months("last", 1), "yyyy-MM").alias("forecast_month"),
        "forecast_paid",
        "history_months",
        "last_month_paid",
    )


def payment_anomaly_scores(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Score each payment for how unusual it is for its account.

    * amount_score: distance of log(amount) from the account's median in
      robust standard deviations (median absolute deviation times 1.4826; where
      most payments are equal and that is 0, mean absolute deviation times
      1.2533); 0 where all payments are equal;
    * type_score: 1 minus the share of the account's payments with this type;
    * timing_score: 1 minus the share of the account's payments on this weekday.

    score adds the three. A payment that several files repeat counts once;
    ``copies`` says how often a single file has it, and ``export_id`` and
    ``line_no`` where it is first.
    """
    paid = F.col("amount_paid")
    signature = ["account_id", "date", "transaction_type", "amount_received", "amount_paid", "reference"]
    per_file = (
        dated_account_transactions(spark, tables_dir)
        .where((paid > 0) & _finite(paid))
        .select(*signature, "day", "export_id", "line_no")
        .repartition(*signature)  # serves both counts
        .groupBy(*signature, "day", "export_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("line_no"))
    )
    rows = saved(
        per_file.groupBy(*signature, "day")
        .agg(F.max("n").cast("int").alias("copies"), F.min(F.struct("export_id", "line_no")).alias("first"))
        .withColumns({"_log": F.log(paid), "_weekday": F.dayofweek("day")}),
        "payments",
    )
    # A sketch has no weights, so a payment is repeated for each copy in its file.
    each = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    medians = each.groupBy("account_id").agg(
        F.percentile_approx("_log", 0.5, accuracy).alias("_median"), F.count(F.lit(1)).alias("_payments")
    )
    distance = F.abs(F.col("_log") - F.col("_median"))
    spread = each.join(medians, "account_id").groupBy("account_id").agg(
        F.percentile_approx(distance, 0.5, accuracy).alias("_mad"), F.avg(distance).alias("_mean_distance")
    )
    types = rows.groupBy("account_id", "transaction_type").agg(F.sum("copies").alias("_type_n"))
    weekdays = rows.groupBy("account_id", "_weekday").agg(F.sum("copies").alias("_weekday_n"))
    scored = (
        rows.join(medians.join(spread, "account_id"), "account_id")
        .join(types, ["account_id", "transaction_type"])
        .join(weekdays, ["account_id", "_weekday"])
    )
    robust_sd = F.when(F.col("_mad") > 0, F.col("_mad") * 1.4826).otherwise(F.col("_mean_distance") * 1.2533)
    return scored.select(
        "first.export_id",
        "first.line_no",
        "account_id",
        "day",
        "transaction_type",
        "amount_paid",
        "copies",
        F.when(robust_sd > 0, distance / robust_sd).otherwise(0.0).alias("amount_score"),
        (1 - F.col("_type_n") / F.col("_payments")).alias("type_score"),
        (1 - F.col("_weekday_n") / F.col("_payments")).alias("timing_score"),
    ).withColumn("score", F.col("amount_score") + F.col("type_score") + F.col("timing_score"))
