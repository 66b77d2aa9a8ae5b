"""Integer keys delivered as text.

Order lines carry their order and product ids as text, sometimes with leading zeros
("00000000010251").  Joins must compare the integers, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def parse_key(text: Column, name: str = "key") -> Column:
    """Strictly parse a key text as a base-10 BIGINT, leading zeros ignored.

    NULL stays NULL.  Any other text that is not a base-10 integer within BIGINT range
    fails the job with an error naming the bad value, instead of silently dropping the
    line from every figure.

    The check avoids a regular expression on this hot path: the ANSI cast accepts
    only an optional sign and digits once surrounding white space and control characters
    are trimmed, so requiring a first character above U+0020 and below U+007F and a digit
    at the end makes it exactly the strict integer syntax.
    """
    parsed = text.try_cast("bigint")
    untrimmed = F.left(text, F.lit(1)).between("!", "~") & F.right(text, F.lit(1)).between("0", "9")
    ok = parsed.isNotNull() & untrimmed
    return F.when(text.isNull(), F.lit(None).cast("bigint")).when(ok, parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} is not a base-10 integer: "), text)).cast(
            "bigint"
        )
    )


def plain_key_text(key: Column) -> Column:
    """The canonical decimal text of a parsed key (no padding, no sign for positives)."""
    return key.cast("string")
