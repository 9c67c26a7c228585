"""Command line: ``python -m clickshield train|score|submit|block ...``.

* ``train LABELLED_CSV MODEL_DIR`` - fit the production model and print the report.
* ``score UNLABELLED_CSV MODEL_DIR OUTPUT_CSV [TABLE]`` - write predictions
  (the folder must not exist) and optionally replace a catalog table.
* ``submit Offline|Online CSV TABLE MODEL_DIR PREDICTION_TABLE`` - load a file into a new
  table, then train the model on it or replace the predictions by its own.
* ``block UNLABELLED_CSV MODEL_DIR [TOP]`` - print the addresses to block.

The Spark session comes from ``spark-submit`` or the local defaults; set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clickshield.operators import blocking, models
from clickshield.plans import jobs
from clickshield.sources.csv_files import read_unlabelled_csv


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickshield")
    sub = parser.add_subparsers(dest="command", required=True)
    train = sub.add_parser("train")
    train.add_argument("csv")
    train.add_argument("model")
    train.add_argument("--seed", type=int, default=1)
    score = sub.add_parser("score")
    score.add_argument("csv")
    score.add_argument("model")
    score.add_argument("output")
    score.add_argument("table", nargs="?")
    submit = sub.add_parser("submit")
    submit.add_argument("mode", choices=["Offline", "Online"])
    for name in ("csv", "table", "model", "predictions"):
        submit.add_argument(name)
    block = sub.add_parser("block")
    block.add_argument("csv")
    block.add_argument("model")
    block.add_argument("top", nargs="?", type=int)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"clickshield-{args.command}").getOrCreate()
    if args.command == "train":
        jobs.train_job_csv(spark, args.csv, args.model, args.seed).report(spark).show()
    elif args.command == "score":
        out = jobs.score_job_csv(spark, args.model, args.csv, args.output, args.table)
        print(f"scored {out.count()} clicks")
    elif args.command == "submit":
        jobs.submit_file(spark, args.mode, args.csv, args.table, args.model, args.predictions).show()
    else:
        scored = jobs.score_clicks(models.load_model(args.model), read_unlabelled_csv(spark, args.csv))
        blocking.ips_to_block(scored, limit=args.top).where("block").show(args.top or 50)


if __name__ == "__main__":
    main()
