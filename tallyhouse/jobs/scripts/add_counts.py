"""Reducer: read ``key<TAB>count`` records with equal keys adjacent, and write each key's total."""

import sys
from itertools import groupby


def main() -> None:
    records = (line.split(b"\t") for line in sys.stdin.buffer)
    for key, group in groupby(records, key=lambda record: record[0]):
        sys.stdout.buffer.write(
            b"%s\t%d\n" % (key, sum(int(record[1]) for record in group))
        )


if __name__ == "__main__":
    main()
