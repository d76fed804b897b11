"""Free-text pay to annual figures, as staged Spark column expressions.

Two rule sets are provided:

* ``normalize`` (the current rules): rewrite the text into a canonical form, find a low
  and a high amount, infer the pay period from the written words or from the size of the
  amount, repair mixed magnitudes ('$80 - 100k') and annualise. Known quirks are kept on
  purpose: a one-sided range is halved ('Up to $150k' gives 75,000), weekly pay is read as
  another period, and decimals are cut off ('$92.5k' is read as $92 an hour).
* ``normalize_explicit`` (the older rules): only a written period counts, '$' is optional
  unless the text has exactly one hyphen, and nothing is repaired or halved.

Every step is a built-in expression, so the work stays inside whole-stage code generation.
Amounts are parsed as doubles because 'k' expansion can produce more digits than a 64-bit
integer holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import SPACE_CLASS, _col

# Period phrases of the current rules, rewritten in this order (plain substrings, also
# inside words). Each list is applied pattern by pattern.
HOUR_PATTERNS = ["per hour", "p. h.", "p.h.", "p/h", "ph", "/hour", "/ hour", "/hr", "/h", "perhour", "an hour"]
DAY_PATTERNS = ["per day", "perday", "p. d.", "p.d.", "p/d", "a day", "daily", "/day", "pd", "dr", "day rate", "dayrate"]
FORTNIGHT_PATTERNS = ["per fortnight", "perfortnight", "p. fn.", "p.fn.", "p/fn", "2 weeks", "2weeks", "2-weeks",
                      "a fortnight", "a f.n.", "a fn"]
WEEK_PATTERNS = ["per week", "perweek", "p. wk.", "p.wk.", "p/wk", "a week", "a w.", "a wk"]
YEAR_PATTERNS = ["per annum", "perannum", "p. yr.", "p.yr.", "p/yr", "per year", "peryear", "p.a.", "pa", "p.a"]

# Period phrases of the older explicit rules (no yearly phrases; weekly ones hold 'k', which
# is expanded first, so they never match).
EXPLICIT_HOUR_PATTERNS = ["per hour", "p. h.", "p.h.", "p/h"]
EXPLICIT_DAY_PATTERNS = ["per day", "perday", "p. d.", "p.d.", "p/d"]
EXPLICIT_FORTNIGHT_PATTERNS = FORTNIGHT_PATTERNS[:8]
EXPLICIT_WEEK_PATTERNS = ["per week", "perweek", "p. wk.", "p.wk.", "p/wk"]

# Multipliers to a year and the amount ceilings under which a written period applies.
HOURS_PER_YEAR, DAYS_PER_YEAR, WEEKS_PER_YEAR, FORTNIGHTS_PER_YEAR = 1976, 260, 52, 26
HOUR_CAP, DAY_CAP, WEEK_CAP, FORTNIGHT_CAP, YEAR_CAP = 400, 4000, 20000, 30000, 1000000
EXPLICIT_HOUR_CAP, EXPLICIT_FORTNIGHT_CAP = 999, 40000

BLANKS = ("", "Unknown")

# A dollar amount: '$', at most one white space, digits (decimals are cut off).
DOLLAR_AMOUNT = rf"\$[{SPACE_CLASS}]?([0-9]+)"
# An amount whose '$' is optional.
ANY_AMOUNT = rf"\$?[{SPACE_CLASS}]?([0-9]+)"
SPACED_DIGITS = rf"(\p{{Nd}})[{SPACE_CLASS}]+(\p{{Nd}})"

OUTPUT_COLUMNS = ["salary_min", "salary_max", "per_annum", "per_hour", "per_day"]


def _replace_all(c: Column, patterns: list[str], target: str) -> Column:
    for p in patterns:
        c = F.replace(c, F.lit(p), F.lit(target))
    return c


def _dfloor(c: Column) -> Column:
    """Floor of a double that stays a double (no 64-bit overflow for huge amounts)."""
    return c - F.pmod(c, F.lit(1.0))


def _amounts(text: Column, pattern: str) -> Column:
    """All amounts matching ``pattern`` (group 1), as doubles, in text order."""
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), lambda x: x.try_cast("double"))


def _first(arr: Column) -> Column:
    return F.coalesce(F.try_element_at(arr, F.lit(1)), F.lit(0.0))


def _zero_below(c: Column, floor_value: float = 20) -> Column:
    return F.when(c < floor_value, F.lit(0.0)).otherwise(c)


def _closest_pair(amounts: Column) -> Column:
    """Among amounts above 20, for each i the first later j with 0.5 < a[i]/a[j] < 2; the
    last i that has such a partner gives (lo, hi). Null when no pair exists."""
    a = F.filter(amounts, lambda x: x > 20)
    pairs = F.transform(
        a,
        lambda x, i: F.struct(
            x.alias("lo"),
            F.try_element_at(
                F.filter(F.slice(a, i + 2, F.size(a)), lambda y: ((x / y) > 0.5) & ((x / y) < 2.0)),
                F.lit(1),
            ).alias("hi"),
        ),
    )
    return F.try_element_at(F.filter(pairs, lambda p: p["hi"].isNotNull()), F.lit(-1))


def rewrite_text(c: Column | str) -> Column:
    """Canonical pay text of the current rules (the ``salary_formatted`` column).

    Null becomes 'Unknown'; '' and 'Unknown' are returned as they are.
    """
    raw = _col(c)
    t = F.lower(F.replace(raw, F.lit("to"), F.lit("-")))
    t = F.replace(t, F.lit(","), F.lit(""))
    t = F.regexp_replace(t, SPACED_DIGITS, "$1$2")
    t = _replace_all(t, HOUR_PATTERNS, "per hr")
    t = _replace_all(t, DAY_PATTERNS, "per dy")
    t = _replace_all(t, FORTNIGHT_PATTERNS, "per fn")
    t = _replace_all(t, WEEK_PATTERNS, "per w")
    t = _replace_all(t, YEAR_PATTERNS, "per yr")
    t = F.replace(t, F.lit("k"), F.lit("000"))
    return F.when(raw.isNull(), F.lit("Unknown")).when(raw.isin(*BLANKS), raw).otherwise(t)


def _hyphens(t: Column) -> Column:
    return F.length(t) - F.length(F.replace(t, F.lit("-"), F.lit("")))


def _first_match(text: Column, pattern: str) -> Column:
    """The first amount matching ``pattern`` (group 1) as a double; 0 when there is none."""
    return F.coalesce(F.regexp_extract(text, pattern, 1).try_cast("double"), F.lit(0.0))


def range_struct(formatted: Column | str) -> Column:
    """struct(lo, hi) from rewritten pay text. Blank texts give zeros.

    No '-': both are the first dollar amount. One '-': lo is the first dollar amount left of
    it and hi the first digit run right of it, each 0 if below 20. More: the closest pair.
    The common cases use one regular-expression match each; only texts with two or more
    hyphens build the list of amounts."""
    f = _col(formatted)
    n = _hyphens(f)
    first_dollar = _first_match(f, DOLLAR_AMOUNT)
    one_lo = _zero_below(_first_match(F.substring_index(f, "-", 1), DOLLAR_AMOUNT))
    one_hi = _zero_below(_first_match(F.substring_index(f, "-", -1), ANY_AMOUNT))
    pair = _closest_pair(_amounts(f, DOLLAR_AMOUNT))
    zero = F.lit(0.0)
    return (F.when(f.isNull() | f.isin(*BLANKS), F.struct(zero.alias("lo"), zero.alias("hi")))
            .when(n == 0, F.struct(first_dollar.alias("lo"), first_dollar.alias("hi")))
            .when(n == 1, F.struct(one_lo.alias("lo"), one_hi.alias("hi")))
            .otherwise(F.struct(F.coalesce(pair["lo"], zero).alias("lo"), F.coalesce(pair["hi"], zero).alias("hi"))))


def extract_range(formatted: Column | str) -> tuple[Column, Column]:
    """(lo, hi) from rewritten pay text; see ``range_struct``."""
    r = range_struct(formatted)
    return r["lo"], r["hi"]


def _mid(lo: Column, hi: Column) -> Column:
    return (F.when((lo != 0) & (hi != 0), _dfloor((lo + hi) / 2))
            .when(lo != 0, lo).otherwise(hi))


def multiplier(formatted: Column | str, lo: Column, hi: Column) -> Column:
    """Annualising multiplier of the current rules (first matching rule wins)."""
    f = _col(formatted)
    mid = _mid(lo, hi)
    return (
        F.when((lo > YEAR_CAP) | (hi > YEAR_CAP) | (mid > YEAR_CAP), F.lit(0.001))
        .when(f.contains("per yr") | (mid >= YEAR_CAP), F.lit(1.0))
        .when(f.contains("per hr") & (mid < HOUR_CAP), F.lit(float(HOURS_PER_YEAR)))
        .when(f.contains("per dy") & (mid < DAY_CAP), F.lit(float(DAYS_PER_YEAR)))
        .when(f.contains("per wk") & (mid < WEEK_CAP), F.lit(float(WEEKS_PER_YEAR)))
        .when(f.contains("per fn") & (mid < FORTNIGHT_CAP), F.lit(float(FORTNIGHTS_PER_YEAR)))
        .when(mid < HOUR_CAP, F.lit(float(HOURS_PER_YEAR)))
        .when((mid > HOUR_CAP) & (mid < DAY_CAP), F.lit(float(DAYS_PER_YEAR)))
        .otherwise(F.lit(1.0))
    )


def repair(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Bring lo and hi to one magnitude ('$80 - 100k', '$100,000 - $120')."""
    first_case = lo < hi / 1000
    lo1 = F.when(first_case & (hi < YEAR_CAP), lo * 1000).otherwise(lo)
    hi1 = F.when(first_case & ~(hi < YEAR_CAP) & (hi > YEAR_CAP), hi / 1000).otherwise(hi)
    second_case = hi1 < lo1
    hi2 = F.when(second_case & (lo1 < YEAR_CAP), hi1 * 1000).otherwise(hi1)
    lo2 = F.when(second_case & ~(lo1 < YEAR_CAP) & (lo1 > YEAR_CAP), lo1 / 1000).otherwise(lo1)
    return lo2, hi2


def _let(value: Column, body) -> Column:
    """Bind ``value`` once and evaluate ``body(value)``.

    Spark's optimizer inlines column aliases into later projections and into pushed-down
    filters, so a long staged chain referenced several times would be copied many times.
    A lambda variable is evaluated once per row and cannot be inlined."""
    return F.element_at(F.transform(F.array(value), body), 1)


def annual_figures(lo: Column, hi: Column, m: Column, mid: Column) -> dict[str, Column]:
    per_annum = mid * m
    return {
        "salary_min": lo * m,
        "salary_max": hi * m,
        "per_annum": per_annum,
        "per_hour": _dfloor(per_annum / HOURS_PER_YEAR),
        "per_day": _dfloor(per_annum / DAYS_PER_YEAR),
    }


def _zeros() -> Column:
    return F.struct(*[F.lit(0.0).alias(n) for n in OUTPUT_COLUMNS])


def salary_struct(text: Column | str) -> Column:
    """A struct of salary_min, salary_max, per_annum, per_hour, per_day, salary_formatted,
    lo and hi (the range before repair) by the current rules."""
    raw = _col(text)

    def with_range(f: Column) -> Column:
        return _let(range_struct(f), lambda r: with_multiplier(f, r))

    def with_multiplier(f: Column, r: Column) -> Column:
        m = multiplier(f, r["lo"], r["hi"])
        return _let(m, lambda mv: with_repair(f, r, mv))

    def with_repair(f: Column, r: Column, m: Column) -> Column:
        lo_r, hi_r = repair(r["lo"], r["hi"])
        return _let(F.struct(lo_r.alias("lo"), hi_r.alias("hi")), lambda q: output(f, r, m, q))

    def output(f: Column, r: Column, m: Column, q: Column) -> Column:
        figures = annual_figures(q["lo"], q["hi"], m, _dfloor((q["lo"] + q["hi"]) / 2))
        return F.struct(*[v.alias(k) for k, v in figures.items()], f.alias("salary_formatted"),
                        r["lo"].alias("lo"), r["hi"].alias("hi"))

    blank = raw.isNull() | raw.isin(*BLANKS)
    zero = F.struct(*[F.lit(0.0).alias(n) for n in OUTPUT_COLUMNS],
                    rewrite_text(raw).alias("salary_formatted"), F.lit(0.0).alias("lo"), F.lit(0.0).alias("hi"))
    return F.when(blank, zero).otherwise(_let(rewrite_text(raw), with_range))


def figures_struct(formatted: Column, rng: Column) -> Column:
    """Multiplier, repair and annual figures from the rewritten text and struct(lo, hi),
    as one struct. Both inputs are bound once, so the optimizer cannot copy them."""
    def body(v: Column) -> Column:
        f, lo, hi = v["f"], v["r"]["lo"], v["r"]["hi"]
        return _let(multiplier(f, lo, hi), lambda m: _repaired(lo, hi, m))

    def _repaired(lo: Column, hi: Column, m: Column) -> Column:
        lo_r, hi_r = repair(lo, hi)
        return _let(F.struct(lo_r.alias("lo"), hi_r.alias("hi")), lambda q: F.struct(
            *[v.alias(k) for k, v in annual_figures(q["lo"], q["hi"], m, _dfloor((q["lo"] + q["hi"]) / 2)).items()]))

    return _let(F.struct(formatted.alias("f"), rng.alias("r")), body)


def normalize(df: DataFrame, text_col: str = "salary_text", prefix: str = "") -> DataFrame:
    """Add salary_min, salary_max, per_annum, per_hour, per_day and salary_formatted (and
    ``<prefix>lo``, ``<prefix>hi``: the extracted range before the repair).

    Three narrow steps: the rewrite and the range run as compiled expressions; only the
    small final step is bound with lambdas (see ``_let``). Blank texts fall out as zeros
    because their range is (0, 0)."""
    f, r, s = f"{prefix}__f", f"{prefix}__r", f"{prefix}__salary"
    staged = df.withColumn(f, rewrite_text(text_col)).withColumn(r, range_struct(F.col(f)))
    staged = staged.withColumn(s, figures_struct(F.col(f), F.col(r)))
    cols = [F.col(f"{s}.{n}").alias(n) for n in OUTPUT_COLUMNS]
    cols += [F.col(f).alias("salary_formatted"), F.col(f"{r}.lo").alias(f"{prefix}lo"),
             F.col(f"{r}.hi").alias(f"{prefix}hi")]
    return staged.select("*", *cols).drop(f, r, s)


def rewrite_explicit(c: Column | str) -> Column:
    """Canonical pay text of the older explicit rules."""
    t = F.lower(F.replace(_col(c), F.lit("to"), F.lit("-")))
    t = F.replace(t, F.lit("k"), F.lit("000"))
    t = F.replace(t, F.lit(","), F.lit(""))
    t = _replace_all(t, EXPLICIT_HOUR_PATTERNS, "per hr")
    t = _replace_all(t, EXPLICIT_DAY_PATTERNS, "per dy")
    t = _replace_all(t, EXPLICIT_FORTNIGHT_PATTERNS, "per fn")
    t = _replace_all(t, EXPLICIT_WEEK_PATTERNS, "per wk")
    return t


def explicit_struct(text: Column | str) -> Column:
    """A struct of salary_min, salary_max, per_annum, per_hour, per_day by the older
    explicit rules."""
    raw = _col(text)

    def with_range(f: Column) -> Column:
        n = _hyphens(f)
        first_any = _first_match(f, ANY_AMOUNT)
        one_lo = _zero_below(_first_match(F.substring_index(f, "-", 1), DOLLAR_AMOUNT))
        one_hi = _zero_below(_first_match(F.substring_index(f, "-", -1), ANY_AMOUNT))
        pair = _closest_pair(_amounts(f, ANY_AMOUNT))
        zero = F.lit(0.0)
        r = (F.when(n == 0, F.struct(first_any.alias("lo"), first_any.alias("hi")))
             .when(n == 1, F.struct(one_lo.alias("lo"), one_hi.alias("hi")))
             .otherwise(F.struct(F.coalesce(pair["lo"], zero).alias("lo"), F.coalesce(pair["hi"], zero).alias("hi"))))
        return _let(r, lambda rr: with_mid(f, rr))

    def with_mid(f: Column, r: Column) -> Column:
        return _let(_mid(r["lo"], r["hi"]), lambda mid: output(f, r["lo"], r["hi"], mid))

    def output(f: Column, lo: Column, hi: Column, mid: Column) -> Column:
        m = (
            F.when((lo > YEAR_CAP) | (hi > YEAR_CAP) | (mid > YEAR_CAP), F.lit(0.001))
            .when(f.contains("per hr") & (mid < EXPLICIT_HOUR_CAP), F.lit(float(HOURS_PER_YEAR)))
            .when(f.contains("per dy") & (mid < DAY_CAP), F.lit(float(DAYS_PER_YEAR)))
            .when(f.contains("per wk") & (mid < WEEK_CAP), F.lit(float(WEEKS_PER_YEAR)))
            .when(f.contains("per fn") & (mid < EXPLICIT_FORTNIGHT_CAP), F.lit(float(FORTNIGHTS_PER_YEAR)))
            .otherwise(F.lit(1.0))
        )
        figures = _let(m, lambda mv: F.struct(*[v.alias(k) for k, v in annual_figures(lo, hi, mv, mid).items()]))
        return F.when(mid == 0, _zeros()).otherwise(figures)

    blank = raw.isNull() | raw.isin(*BLANKS)
    return F.when(blank, _zeros()).otherwise(_let(rewrite_explicit(raw), with_range))


def normalize_explicit(df: DataFrame, text_col: str = "salary_text") -> DataFrame:
    """Add salary_min, salary_max, per_annum, per_hour and per_day by the older rules."""
    staged = df.withColumn("__salary", explicit_struct(text_col))
    return staged.select("*", *[F.col(f"__salary.{n}").alias(n) for n in OUTPUT_COLUMNS]).drop("__salary")
