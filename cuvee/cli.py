"""Command line: run the cluster analysis or load lab exports on named inputs.

    python -m cuvee.cli analyse (--samples PATH | --csv PATH) --out DIR [--k 2]
                                [--scaling none|mean|range] [--features ph,alcohol,...]
                                [--label quality] [--bands 2..7] [--keys sample_id,loaded_at]
                                [--score-raw] [--on-invalid skip|error]
    python -m cuvee.cli ingest --lines PATH --out DIR [--check-header]

Submit it with ``spark-submit`` on a cluster; ``--master`` is only for local runs.
"""

from __future__ import annotations

import argparse
import json

from cuvee import schema as S
from cuvee.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cuvee")
    parser.add_argument("--master", default=None, help="Spark master for local runs")
    sub = parser.add_subparsers(dest="command", required=True)

    an = sub.add_parser("analyse", help="profile, cluster, project and score a sample table")
    source = an.add_mutually_exclusive_group(required=True)
    source.add_argument("--samples", help="Parquet table")
    source.add_argument("--csv", help="';'-delimited lab export files with a header line")
    an.add_argument("--out", required=True, help="folder for the result tables")
    an.add_argument("--k", type=int, default=2)
    an.add_argument("--scaling", choices=("none", "mean", "range"), default="none",
                    help="cluster raw values, values minus their mean, or divided by their IQR")
    an.add_argument("--features", default=",".join(S.SELECTED),
                    help="numeric columns to cluster on, comma-separated")
    an.add_argument("--label", default=S.GRADE, help="column to compare the clusters with")
    an.add_argument("--bands", type=int, default=None,
                    help="bands of a numeric label in the chart tables (default: as many as clusters)")
    an.add_argument("--keys", default="sample_id,loaded_at",
                    help="columns that name a row in the chart tables, comma-separated")
    an.add_argument("--score-raw", action="store_true",
                    help="measure the silhouette over raw values")
    an.add_argument("--seed", type=int, default=1)
    an.add_argument("--on-invalid", choices=("skip", "error"), default="skip",
                    help="rows with a missing or NaN reading: leave out, or stop")

    ing = sub.add_parser("ingest", help="load raw export lines into the typed table")
    ing.add_argument("--lines", required=True, help="Parquet table of export lines")
    ing.add_argument("--out", required=True, help="folder holding typed/ and quarantine/")
    ing.add_argument("--check-header", action="store_true")

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "analyse":
        from cuvee.plans.analysis import Settings, analyse_csv, analyse_path

        settings = Settings(k=args.k, features=tuple(args.features.split(",")),
                            scaling=args.scaling, score_raw=args.score_raw, label=args.label,
                            bands=args.bands, keys=tuple(filter(None, args.keys.split(","))),
                            seed=args.seed, on_invalid=args.on_invalid)
        result = (analyse_csv(spark, args.csv, settings, args.out) if args.csv
                  else analyse_path(spark, args.samples, settings, args.out))
        print(json.dumps({"silhouette": result.silhouette,
                          "centres": [list(c) for c in result.model.centres]}))
    else:
        from cuvee.plans.exports import ingest

        typed = ingest(spark, spark.read.parquet(args.lines), args.out, args.check_header)
        print(json.dumps({"typed_rows": typed.count()}))


if __name__ == "__main__":
    main()
