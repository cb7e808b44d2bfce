"""Statistical tests of whether a string was drawn at random from its alphabet, in pure Spark SQL.

Randomness is the null hypothesis. It is rejected for words, identifiers, counters and padding, which get small
p-values. The remaining strings are candidate secret keys.
"""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.columns import once

# Alphabets used to encode secret keys, smallest first.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "letters": ascii_letters,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
    "mixed": digits + ascii_letters + "+/-_",
}

_CHARACTER_CLASSES = ("[0-9]", "[a-z]", "[A-Z]", "[^0-9a-zA-Z]")
# Abramowitz and Stegun 7.1.26: erfc(x) is about exp(-x * x) times this polynomial in 1 / (1 + 0.3275911 x).
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)
# Number of equal-width histogram bins used to find the false discovery rate (FDR) cutoffs.
_HISTOGRAM_STEPS = 1000


def run_randomness_tests(df: DataFrame, token_col: str) -> DataFrame:
    """Add ``encoding`` and ``p_value`` columns for a string column, replacing existing columns with those names.

    Four tests are combined by Fisher's method: chi-squared uniformity of the symbols and of the character classes,
    a runs test on the alphabet's upper and lower halves, and serial correlation. Both columns are null if the string
    is null, has fewer than two characters or contains characters outside all alphabets.
    """
    text = F.col(token_col)
    encoding = F.when(
        F.length(text) > 1,
        F.coalesce(
            *(F.when(_matches_encoding(text, name), name) for name in ALPHABETS)
        ),
    )
    alphabets = F.map_from_arrays(
        F.lit(list(ALPHABETS)), F.lit(list(ALPHABETS.values()))
    )
    p_value = once(
        alphabets[F.col("encoding")], lambda alphabet: _combined_p_value(text, alphabet)
    )
    return df.withColumn("encoding", encoding).withColumn(
        "p_value", F.when(F.isnotnull("encoding"), p_value)
    )


def compute_fdr_cutoffs(
    test_results: DataFrame, strata: list[str], fdr: float
) -> DataFrame:
    """Return each stratum's ``cutoff``, up to which a ``p_value`` is significant at the given false discovery rate.

    Runs the Benjamini-Hochberg procedure on a histogram to avoid sorting the p-values. Strata with no discoveries
    are omitted.
    """
    step = F.least(
        F.greatest(F.ceil(F.col("p_value") / fdr * _HISTOGRAM_STEPS), F.lit(1)),
        F.lit(_HISTOGRAM_STEPS + 1),
    )
    window = Window.partitionBy(*strata)
    scaled_cdf = (
        F.sum("count").over(window.orderBy("step"))
        * _HISTOGRAM_STEPS
        / F.sum("count").over(window)
    )
    histogram = (
        test_results.filter("p_value IS NOT NULL")
        .groupBy(*strata, step.alias("step"))
        .count()
    )
    significant_bins = histogram.withColumn("share", scaled_cdf).filter("step <= share")
    return significant_bins.groupBy(*strata).agg(
        (F.max("share") * fdr / _HISTOGRAM_STEPS).alias("cutoff")
    )


def _matches_encoding(text: Column, encoding: str) -> Column:
    """Check that the text fits the alphabet. Small alphabets also require a digit, or every word would be base 36."""
    alphabet = ALPHABETS[encoding]
    in_alphabet = F.btrim(text, F.lit(alphabet)) == ""
    return (
        in_alphabet & text.rlike("[0-9]")
        if len(alphabet) < len(ascii_letters)
        else in_alphabet
    )


def _combined_p_value(text: Column, alphabet: Column) -> Column:
    def fisher_p_value(x: Column) -> Column:
        fourth_term = F.when(_class_count(alphabet) > 1, x**3 / 6).otherwise(0)
        return F.exp(-x) * (1 + x + x**2 / 2 + fourth_term)

    def sum_neg_log_p_values(centred: Column) -> Column:
        p_values = (
            _symbol_frequency_p_value(text, alphabet),
            _character_class_p_value(text, alphabet),
            _runs_p_value(centred),
            _serial_correlation_p_value(centred, alphabet),
        )
        return -sum(
            F.log(F.greatest(F.least(p_value, F.lit(1.0)), F.lit(1e-300)))
            for p_value in p_values
        )

    centred = F.transform(
        F.split(text, ""),
        lambda symbol: F.instr(alphabet, symbol) - (F.length(alphabet) + 1) / 2,
    )
    return once(once(centred, sum_neg_log_p_values), fisher_p_value)


def _symbol_frequency_p_value(text: Column, alphabet: Column) -> Column:
    length = F.octet_length(text)
    alphabet_size = F.length(alphabet)
    squares = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (length - F.octet_length(F.replace(text, symbol))) ** 2,
    )
    return _chi_squared_tail(
        _array_sum(squares) * alphabet_size / length - length, alphabet_size - 1
    )


def _character_class_p_value(text: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value of the character class counts.

    Short strings repeat too few symbols for the symbol frequency test, but this detects words by their lack of capitals.
    """
    sizes = [F.regexp_count(alphabet, F.lit(pattern)) for pattern in _CHARACTER_CLASSES]
    counts = [F.regexp_count(text, F.lit(pattern)) for pattern in _CHARACTER_CLASSES]
    squares = sum(
        count**2 / F.greatest(size, F.lit(1)) for count, size in zip(counts, sizes)
    )
    statistic = squares * F.length(alphabet) / F.length(text) - F.length(text)
    degrees_of_freedom = _class_count(alphabet) - 1
    return once(
        degrees_of_freedom,
        lambda dof: F.when(dof > 0, _chi_squared_tail(statistic, dof)).otherwise(1.0),
    )


def _class_count(alphabet: Column) -> Column:
    return sum(alphabet.rlike(pattern).cast("int") for pattern in _CHARACTER_CLASSES)


def _runs_p_value(centred: Column) -> Column:
    """Return the runs test p-value. Under the null hypothesis, each next symbol ends a run with probability 0.5."""
    deviation = F.abs(
        _array_sum(
            F.transform(_adjacent_products(centred), lambda product: F.signum(product))
        )
    )
    return 2 * _normal_tail((deviation - 1) / F.sqrt(F.size(centred) - 1))


def _serial_correlation_p_value(centred: Column, alphabet: Column) -> Column:
    variance = (F.length(alphabet) ** 2 - 1) / 12
    return 2 * _normal_tail(
        F.abs(_array_sum(_adjacent_products(centred)))
        / variance
        / F.sqrt(F.size(centred) - 1)
    )


def _adjacent_products(values: Column) -> Column:
    return F.transform(
        F.slice(values, 2, F.size(values)),
        lambda value, prev_index: value * values[prev_index],
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper tail probability, using the Wilson-Hilferty cube-root normal approximation."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    def half_erfc(x: Column) -> Column:
        t = 1 / (1 + 0.3275911 * F.abs(x))
        upper_tail = (
            F.exp(-x * x)
            * sum(coeff * t**power for power, coeff in enumerate(_ERFC_COEFFICIENTS, 1))
            / 2
        )
        return F.when(x < 0, 1 - upper_tail).otherwise(upper_tail)

    return once(z_score / 2**0.5, half_erfc)
