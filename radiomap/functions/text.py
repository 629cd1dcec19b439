"""Text formatting of numbers for export formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A double needs at most 17 significant digits to read back exactly.
MAX_SIGNIFICANT = 17
SCI = r"^(-?)(\d)\.?(\d*)e([+-]\d+)$"


def shortest_scientific(c: Column) -> Column:
    """The shortest ``%.Ne`` text of a double that reads back to the same double."""
    candidates = []
    for p in range(MAX_SIGNIFICANT):
        text = F.format_string(f"%.{p}e", c)
        candidates.append(F.when(text.try_cast("double") == c, text))
    return F.coalesce(*candidates)


def with_decimal_text(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add text columns holding doubles as the shortest decimal that reads back exactly.

    ``columns`` maps each new column to a DOUBLE column.  The text has no
    exponent and at least one digit after the point: ``868.1``, ``0.0``,
    ``-33.5``, ``0.00001``.  The work is split over a few projections so each
    generated function stays small.
    """
    # Fast path: the JVM's own text of the double, when it has no exponent and
    # no shorter text reads back.  Only the other rows search for the
    # shortest text digit by digit.
    step0 = df.withColumns({f"_jv_{o}": F.col(i).cast("string") for o, i in columns.items()})
    fast = {}
    for o, i in columns.items():
        jv = F.col(f"_jv_{o}")
        digits = F.length(F.regexp_replace(F.regexp_replace(jv, r"[-.]", ""), r"^0+|0+$", ""))
        shorter = F.printf(F.concat(F.lit("%."), F.greatest(digits - 2, F.lit(0)).cast("string"), F.lit("e")), F.col(i))
        fast[f"_fast_{o}"] = ~jv.contains("E") & ((digits <= 1) | (shorter.try_cast("double") != F.col(i)))
    step0 = step0.withColumns(fast)
    step1 = step0.withColumns(
        {f"_sci_{o}": F.when(~F.col(f"_fast_{o}"), shortest_scientific(F.col(i))) for o, i in columns.items()}
    )
    parts = {}
    for o in columns:
        s = F.col(f"_sci_{o}")
        digits = F.regexp_replace(F.concat(F.regexp_extract(s, SCI, 2), F.regexp_extract(s, SCI, 3)), "0+$", "")
        parts[f"_sgn_{o}"] = F.regexp_extract(s, SCI, 1)
        parts[f"_dig_{o}"] = F.when(digits == "", F.lit("0")).otherwise(digits)
        parts[f"_exp_{o}"] = F.regexp_extract(s, SCI, 4).cast("int")
    step2 = step1.withColumns(parts)
    out = {}
    for o, i in columns.items():
        d, e = F.col(f"_dig_{o}"), F.col(f"_exp_{o}")
        frac = F.substring(d, e + 2, F.lit(MAX_SIGNIFICANT + 1))
        positive = F.concat(
            F.rpad(F.substring(d, F.lit(1), e + 1), e + 1, "0"),
            F.lit("."),
            F.when(frac == "", F.lit("0")).otherwise(frac),
        )
        negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), d)
        slow = F.concat(F.col(f"_sgn_{o}"), F.when(e >= 0, positive).otherwise(negative))
        out[o] = F.when(F.col(i).isNull(), F.lit(None)).when(F.col(f"_fast_{o}"), F.col(f"_jv_{o}")).otherwise(slow)
    helpers = [f"_{k}_{o}" for o in columns for k in ("jv", "fast", "sci", "sgn", "dig", "exp")]
    return step2.withColumns(out).drop(*helpers)
