"""Student roster and exam scores: dimension loading and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.joins import lookup
from tideline.session import table
from tideline.sources.dimension import latest_by_key


def latest_students(spark: SparkSession, folder: str) -> DataFrame:
    """One row per student id from its latest roster line."""
    return latest_by_key(table(spark, folder, "students"), "student_id", "line_no",
                         ["name", "age"])


def load_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The roster as a lookup table: ``student_id, name, age``."""
    return latest_students(spark, folder)


def broadcast_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every score row with the student's age (null when unknown)."""
    ages = latest_students(spark, folder).select("student_id", "age")
    return lookup(table(spark, folder, "scores"), ages, "student_id") \
        .select("student_id", "subject", "score", "age")


def file_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every score row with the student's name; unknown ids get ``""``."""
    names = latest_students(spark, folder).select("student_id", "name")
    joined = lookup(table(spark, folder, "scores"), names, "student_id")
    return joined.select(F.coalesce(F.col("name"), F.lit("")).alias("name"), "subject", "score")
