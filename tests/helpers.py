import datetime
import math


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    """Rows as a sorted list of normalised tuples (order-insensitive compare)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def rows_of(df):
    return [tuple(r) for r in df.collect()]
