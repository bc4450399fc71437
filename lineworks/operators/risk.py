"""How likely a loan is to expire before it is funded, learned from loans that were decided."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.schema import POSTED_FIELDS

OPEN, EXPIRED, FUNDED = "fundraising", "expired", "funded"
#: Places for hashed traits; more than the countries, partners and activities of an export.
TRAITS = 4096


def posted_traits(loans: DataFrame) -> DataFrame:
    """``loans`` with a vector ``traits`` of what their pages said when they were posted."""
    amount = F.when(F.col("loan_amount") > 0, F.floor(2 * F.log2("loan_amount"))).cast("string")  # infinite: null
    borrowers = F.least(F.size(F.split("genders", ",")), F.lit(10)).cast("string")
    women = F.when(F.col("genders").rlike(r"(?i)(^|[^a-z])male"), F.lit("some men")).otherwise(F.lit("no men"))
    texts = {name: F.col(name) for name in POSTED_FIELDS if name not in ("genders", "posted_time")}
    month, hour = F.substring("posted_time", 6, 2), F.substring("posted_time", 12, 2)
    texts |= {"amount": amount, "borrowers": borrowers, "women": women, "month": month, "hour": hour}
    named = loans.select("loan_id", "status", *[F.coalesce(text, F.lit("")).alias(f"trait_{name}") for name, text in texts.items()])
    hasher = FeatureHasher(inputCols=[f"trait_{name}" for name in texts], outputCol="traits", numFeatures=TRAITS)
    return hasher.transform(named).select("loan_id", "status", "traits")


def expiry_risk(loans: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Per open or decided loan: ``risk``, the estimated probability that it expires, and ``tested``.

    ``loans`` has one row per ``loan_id`` and is read many times, so store it first.  The model,
    a logistic regression, learns from decided loans but for ``test_share`` of them, drawn by a
    hash of their id and marked ``tested``.  Its penalty is as strong as it must be for traits that tell nothing to
    get no weight, which depends on the number of loans: with few of them, or none that stands
    out, every loan gets the share that expired.  Without any decided loan that is 0.5.
    """
    decided, expired = F.col("status").isin(EXPIRED, FUNDED), (F.col("status") == EXPIRED).cast("double")
    draw = F.xxhash64("loan_id", F.lit("tested"))
    last_drawn = loans.where(decided).agg(F.percentile_approx(draw, test_share)).first()[0]
    tested = F.coalesce(decided & (draw <= F.lit(last_drawn)), F.lit(False))
    rows = posted_traits(loans.where(decided | (F.col("status") == OPEN))).withColumn("tested", tested)
    known = rows.where(decided & ~F.col("tested")).select("traits", expired.alias("label"))
    n, share = known.agg(F.count("*"), F.avg("label")).first()
    if not share or share == 1:  # none, or all alike
        return rows.select("loan_id", "status", "tested", F.lit(0.5 if share is None else share).alias("risk"))
    penalty = math.sqrt(share * (1 - share) * 2 * math.log(TRAITS) / n)
    model = LogisticRegression(featuresCol="traits", elasticNetParam=1.0, regParam=penalty, maxIter=50).fit(known)
    # The summary of the training holds the session, which can't be sent to tasks once it has observed a load.
    model._java_obj.setSummary(loans.sparkSession._jvm.scala.Option.empty())
    scored = model.transform(rows)
    return scored.select("loan_id", "status", "tested", vector_to_array("probability")[1].alias("risk"))
