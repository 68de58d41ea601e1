"""Command line: ``python -m wordmill <command> ...``.

Commands
  count-to-files IN OUT [--files N]   count whitespace tokens of every readable file under
                                      IN into at most N sorted word<TAB>cnt files in OUT
  add-files TABLE IN                  add the counts of the files under IN, of any size, to
                                      the stored keyed table at TABLE, each file once
  live-count TABLE IN [--watch]       add files to TABLE as they land under IN and report the
                                      tokens so far after every batch; --watch waits for more
  vocabulary TABLE IN                 add the normalized words of the files under IN to
                                      the vocabulary at TABLE (seeded with test -> 1993)
  list TABLE OUT                      write the entries of TABLE as 'word  ->  cnt' lines
                                      and print their number
  export TABLE OUT                    write TABLE as one byte-ordered word<TAB>cnt file
"""

from __future__ import annotations

import argparse
import sys

from wordmill.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wordmill", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("count-to-files")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--files", type=int, default=10)
    for name in ("add-files", "live-count", "vocabulary"):
        p = sub.add_parser(name)
        p.add_argument("table")
        p.add_argument("input")
        if name == "live-count":
            p.add_argument("--watch", action="store_true")
    for name in ("list", "export"):
        p = sub.add_parser(name)
        p.add_argument("table")
        p.add_argument("output")
    args = parser.parse_args(argv)

    spark = build_session()
    from wordmill.operators import sinks
    from wordmill.plans import files, keyed
    from wordmill.sources.files import read_text_folder
    from wordmill.sources.store import VersionedTable
    from wordmill.streaming import jobs

    if args.command == "count-to-files":
        files.word_count_to_files(spark, args.input, args.output, args.files)
    elif args.command == "add-files":
        print(f"files added: {files.add_text_folder(VersionedTable(spark, args.table), args.input)}")
    elif args.command == "live-count":
        jobs.live_count(spark, args.input, VersionedTable(spark, args.table), watch=args.watch,
                        report=lambda tokens, at: print(f"{at} tokens so far: {tokens}", flush=True)).awaitTermination()
    elif args.command == "vocabulary":
        seen = files.build_vocabulary(VersionedTable(spark, args.table),
                                      read_text_folder(spark, args.input),
                                      seed=files.VOCABULARY_SEED)
        print(f"tokens ingested: {seen.get.get('n_tokens')}")
    elif args.command == "list":
        print(f"entries: {keyed.list_keyed_table(VersionedTable(spark, args.table).read(), args.output)}")
    elif args.command == "export":
        sinks.single_sorted_file(VersionedTable(spark, args.table).read(), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
