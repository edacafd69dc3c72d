from datetime import datetime, timezone


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc).replace(tzinfo=None)


def wide_rows(long_df, key="ListingKey"):
    """{key: {field: value}} from a (key, field, value) frame."""
    out = {}
    for r in long_df.collect():
        out.setdefault(r[key], {})[r["field"]] = r["value"]
    return out
