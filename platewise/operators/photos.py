"""What became of uploaded photos, and how alike the answers to the same photo are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import amount, has_amount
from platewise.operators.reports import eligible_photos
from platewise.sources.tables import utc_date


def _added(events: DataFrame, flag: str) -> DataFrame:
    """Ids of the replies that the events add somewhere, marked with a flag."""
    ids = events.filter((F.col("action") == "add") & F.col("response_id").isNotNull()).select("response_id").distinct()
    return ids.withColumn(flag, F.lit(True))


def photo_funnel(uploads: DataFrame, parsed: DataFrame, calorie_events: DataFrame, favorite_events: DataFrame) -> DataFrame:
    """Per UTC upload day, the photos that reached each stage: uploaded, eligible, answered, accepted,
    and then logged or kept as a favorite.

    Replies are reduced to one row of flags per photo path before they meet the uploads, so a photo
    with many replies or events counts once. Later clears and removes undo nothing."""
    accepted = F.col("reject_reason").isNull()
    analysed = calorie_events.filter(F.col("source") == "analysis")
    replies = parsed.filter(F.col("image_path").isNotNull()).select("response_id", "image_path", accepted.alias("accepted"))
    answers = (
        replies.join(_added(analysed, "logged"), "response_id", "left")
        .join(_added(favorite_events, "favorited"), "response_id", "left")
        .groupBy(F.col("image_path").alias("path"))
        .agg(
            F.lit(True).alias("answered"),
            F.max("accepted").alias("accepted"),
            F.max(F.col("accepted") & F.col("logged")).alias("logged"),
            F.max(F.col("accepted") & F.col("favorited")).alias("favorited"),
        )
    )
    photos = uploads.dropDuplicates(["upload_id"])
    stages = eligible_photos(photos).select("upload_id", "path", F.lit(True).alias("eligible")).join(answers, "path", "left")
    counted = photos.select("upload_id", utc_date(F.col("uploaded_at")).alias("day")).join(stages, "upload_id", "left")
    return counted.groupBy("day").agg(
        F.count("*").alias("uploads"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(c) for c in ("eligible", "answered", "accepted", "logged", "favorited")],
    )


def repeated_photo_answers(photo_files: DataFrame, accepted: DataFrame) -> DataFrame:
    """Photos (equal file contents) with two or more accepted replies, and the span of the model's
    calorie estimates for them.

    Contents are told apart by length and SHA-256, so the bytes themselves are never shuffled."""
    content = F.struct(F.length("content").alias("length"), F.sha2("content", 256).alias("digest"))
    files = (
        photo_files.select("path", "photo_id", content.alias("photo"))
        .groupBy("path")
        .agg(F.max_by("photo", "photo_id").alias("photo"))
        .filter(F.col("path").isNotNull() & (F.col("photo.length") > 0))
    )
    estimate = F.when(has_amount(F.col("nutrients.calories")), amount(F.col("nutrients.calories")))
    replies = accepted.select(F.col("image_path").alias("path"), "user_id", estimate.alias("calories"))
    answered = (
        replies.join(files, "path")
        .groupBy("photo")
        .agg(
            F.count("*").alias("analyses"),
            F.countDistinct("user_id").alias("users"),
            F.min("calories").alias("min_calories"),
            F.max("calories").alias("max_calories"),
        )
        .filter(F.col("analyses") >= 2)
    )
    photos = files.groupBy("photo").agg(F.min("path").alias("path"), F.count("*").alias("files"))
    return photos.join(answered, "photo").select("path", "files", "analyses", "users", "min_calories", "max_calories")
