"""Run the stream job: python -m tickwise.streaming SOURCE BATCH WINDOW TARGET [options].

SOURCE, BATCH and WINDOW are topic names; TARGET is a folder for the output topics,
quarantine and checkpoints. --tables names the folder of landed tables the source
topic is read from; --model the model that scores windows, one of those tables or, with
--models, one that the trainer saved in that folder. With --brokers all topics are Kafka's, and
with --every the job keeps running.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tickwise.streaming.jobs import tick_stream_job


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m tickwise.streaming")
    p.add_argument("source_topic")
    p.add_argument("batch_topic")
    p.add_argument("window_topic")
    p.add_argument("target", help="folder for the published topics and checkpoints")
    p.add_argument("--tables", required=True, help="folder of landed tables")
    p.add_argument("--model", default="trend-svm-01")
    p.add_argument("--models", help="folder of models that the trainer saved")
    p.add_argument("--brokers", help="Kafka brokers, as host:port,...")
    p.add_argument("--every", help='time between batches, such as "5 seconds"; without it the job ends')
    p.add_argument("--delay", default="4 hours", help="watermark delay")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("tick-stream-job").getOrCreate()
    out = tick_stream_job(
        spark, a.tables, a.source_topic, a.batch_topic, a.window_topic, a.target, a.model, a.delay,
        a.models, a.brokers, a.every,
    )
    print(out.groupBy("kind").count().collect())


if __name__ == "__main__":
    main()
