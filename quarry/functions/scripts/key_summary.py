"""A streaming reducer for tab-separated rows clustered and sorted by their first four
fields: for each key it prints the key, its row count, and its smallest and largest value
of the fifth field (an integer; NULL, written as ``\\N``, is skipped).

Rows of one key arrive together, so the script holds one key's running totals at a time.
"""

import sys


def main() -> None:
    key, rows, lo, hi = None, 0, None, None

    def emit():
        if key is not None:
            sys.stdout.write("\t".join([*key, str(rows), "\\N" if lo is None else str(lo), "\\N" if hi is None else str(hi)]) + "\n")

    for line in sys.stdin:
        fields = line.rstrip("\n").split("\t")
        k = tuple(fields[:4])
        if k != key:
            emit()
            key, rows, lo, hi = k, 0, None, None
        rows += 1
        v = fields[4] if len(fields) > 4 else "\\N"
        if v != "\\N" and v != "":
            n = int(v)
            lo = n if lo is None else min(lo, n)
            hi = n if hi is None else max(hi, n)
    emit()


if __name__ == "__main__":
    main()
