"""Train and save the trend model: python -m tickwise.plans MODEL_NAME --tables DIR.

Builds examples from the stored chart responses, searches the classifier grid,
refits the best pair on all examples and saves it under MODEL_NAME in the shared
folder (spark.checkpoint.dir). It prints the folder to give to the stream job as --models.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tickwise.plans.training import DEFAULT_END_DAY, saved_models, trend_model_training


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m tickwise.plans")
    p.add_argument("model_name")
    p.add_argument("--tables", required=True, help="folder of landed tables")
    p.add_argument("--end-day", default=DEFAULT_END_DAY)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("trend-model-training").getOrCreate()
    out = trend_model_training(spark, a.tables, a.model_name, a.end_day)
    print(f"saved {a.model_name} in {saved_models(spark)}")
    print(out.groupBy("label", "prediction").count().orderBy("label", "prediction").collect())


if __name__ == "__main__":
    main()
