"""Finding complaints by how their text reads."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.learning.models import CUTOFF
from marketlake.operators.text import TERM_SEPARATOR, nfkc_lower

_FEATURES = 1 << 16


def review_complaint_model(reviews: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """P(at most 2 stars) of every message written from ``cutoff`` on, learned from earlier messages and their stars.

    Only the message's terms and pairs of neighbouring terms count, hashed to a fixed number of features, so the
    model does not grow with the vocabulary. Messages that differ in case, composed or decomposed accents or white space
    are equal. Exact repeats of a review count once; reviews without a message are left out. A message without a
    known term gets the probability that such a message has.
    """
    columns = ["review_id", "order_id", "review_score", "review_creation_date", "review_comment_message"]
    written = reviews.filter(F.col("review_comment_message").isNotNull()).distinct().select(*columns)
    terms = F.filter(F.split(nfkc_lower(F.col("review_comment_message")), TERM_SEPARATOR), lambda t: t != "")
    pairs = F.zip_with(F.slice("terms", 1, F.greatest(F.size("terms") - 1, F.lit(0))), F.slice("terms", 2, F.size("terms") + 1), lambda a, b: F.concat_ws(" ", a, b))
    read = written.withColumn("terms", terms).withColumn("tokens", F.concat("terms", pairs))
    read = read.withColumn("label", (F.col("review_score") <= 2).cast("double"))
    before = F.col("review_creation_date") < F.to_timestamp(F.lit(cutoff))
    model = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="counts", numFeatures=_FEATURES, binary=True),
            IDF(inputCol="counts", outputCol="features", minDocFreq=3),
            LogisticRegression(labelCol="label", featuresCol="features", regParam=0.02, maxIter=60),
        ]
    ).fit(read.filter(before))
    scored = model.transform(read.filter(~before))
    return scored.select("review_id", "order_id", vector_to_array("probability")[1].alias("p_complaint"))
