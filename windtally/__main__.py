"""Run a job from the command line (``spark-submit -m windtally ...`` or ``python -m windtally``).

Examples::

    python -m windtally access-log-hits --tables /data/tables --out /data/out/docs \\
        --path /analysis/path --key id --bulk
    python -m windtally edit-volume --tables /data/tables --out /data/out/messages
    python -m windtally stream-access-log-hits --source '/landing/log_batches/*' \\
        --checkpoint /shared/ck/hits --index /shared/index/hits --trigger '5 seconds'
"""

from __future__ import annotations

import argparse

from windtally.operators.requests import DEFAULT_KEY, DEFAULT_PATH
from windtally.plans import access_logs, edits
from windtally.session import build_session
from windtally.sinks import files
from windtally.streaming import jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="windtally")
    sub = parser.add_subparsers(dest="job", required=True)

    hits = sub.add_parser("access-log-hits", help="per-minute hit documents from landed batches")
    hits.add_argument("--tables", required=True)
    hits.add_argument("--out", required=True)
    hits.add_argument("--path", default=DEFAULT_PATH)
    hits.add_argument("--key", default=DEFAULT_KEY)
    hits.add_argument("--bulk", action="store_true", help="write bulk-index files")

    vol = sub.add_parser("edit-volume", help="(user,total) messages per 5 seconds")
    vol.add_argument("--tables", required=True)
    vol.add_argument("--out", required=True)

    stream = sub.add_parser("stream-access-log-hits",
                            help="fired windows as documents, from a landing folder")
    stream.add_argument("--source", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--index", required=True)
    stream.add_argument("--path", default=DEFAULT_PATH)
    stream.add_argument("--key", default=DEFAULT_KEY)
    stream.add_argument("--trigger", default=None,
                        help="processing-time interval; omit to process what is there and stop")

    args = parser.parse_args(argv)
    spark = build_session(f"windtally-{args.job}")
    if args.job == "access-log-hits":
        docs = access_logs.access_log_hits(spark, args.tables, args.path, args.key)
        if args.bulk:
            files.write_bulk_file(docs, args.out)
        else:
            files.write_table(docs, args.out)
    elif args.job == "edit-volume":
        files.write_messages(edits.edit_volume(spark, args.tables), args.out)
    else:
        query = jobs.run_access_log_hits_stream(spark, args.source, args.checkpoint, args.index,
                                                args.path, args.key, trigger=args.trigger)
        if args.trigger is not None:
            query.awaitTermination()


if __name__ == "__main__":
    main()
