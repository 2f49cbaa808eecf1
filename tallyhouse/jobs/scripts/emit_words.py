"""Mapper: read one escaped text value per line and write ``word<TAB>count`` records.

Counts are pre-aggregated in memory, so frequent words produce few output records.
"""

import sys
from collections import Counter

MAX_BUFFERED_WORDS = 500_000

# Octal escape sequences for tab, line feed and carriage return.
ESCAPED_SEPARATORS = (rb"\011", rb"\012", rb"\015")


def flush_counts(counts: Counter) -> None:
    sys.stdout.buffer.writelines(
        b"%s\t%d\n" % record for record in counts.items() if record[0]
    )
    counts.clear()


def main() -> None:
    counts = Counter()
    for line in sys.stdin.buffer:
        text = line.rstrip(b"\n")
        if text == rb"\N":
            continue
        for separator in ESCAPED_SEPARATORS:
            text = text.replace(separator, b" ")
        counts.update(text.split(b" "))
        if len(counts) >= MAX_BUFFERED_WORDS:
            flush_counts(counts)
    flush_counts(counts)


if __name__ == "__main__":
    main()
