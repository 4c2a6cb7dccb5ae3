"""Weighted MinHash fingerprints via consistent weighted sampling (Ioffe, 2010), using only DataFrame functions.

Each text is a bag of lowercased words weighted by term frequency. A fingerprint is a sequence of independent samples
from that bag. Two texts match on a sample with probability sum(min(weights)) / sum(max(weights)), which is their
generalized Jaccard similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    format_string,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyward.llm.corpus import text_or_empty

NUM_SAMPLES = 64
# With four hex digits, different samples collide with probability 1 in 65,536.
_DIGITS_PER_SAMPLE = 4
# Samples and terms per row. Higher values would make the generated code too large for the JVM to compile.
_BAND, _TERMS_PER_ROW = 2, 8
_NUM_DRAWS = 3
_TERM = r'[^ \t\n\x0B\f\r.,;:!?"()]++'


def weighted_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    num_samples: int = NUM_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return the `keys` and a hex `fingerprint` of each full `text`, for comparison with `fingerprint_similarity`.

    Terms are delimited by whitespace and sentence punctuation. All texts without terms, including null, share one
    fingerprint. The result has one row per distinct combination of keys and text, so duplicates count once. Keys
    may be null. Empty input gives empty output, and other columns are ignored.

    Terms are never shuffled. Only the samples are, and that shuffle is skipped if `docs` is partitioned by a key.
    """
    if num_samples < 1 or num_samples % _BAND:
        raise ValueError(f"the number of samples must be a multiple of {_BAND}")
    aliases = [f"key_{position}" for position in range(len(keys))]
    texts = (
        docs.select(*keys, text_or_empty())
        .toDF(*aliases, "text")
        .withColumn("text_hash", xxhash64("text"))
    )
    group_cols = [*aliases, "text_hash"]

    # Each band is identified by the index of its first random draw.
    band_ids = ", ".join(
        map(str, range(0, num_samples * _NUM_DRAWS, _BAND * _NUM_DRAWS))
    )
    banded_terms = _weighted_terms(texts, group_cols, seed).selectExpr(
        "*", f"explode(array({band_ids})) AS band"
    )
    minhashes = _compute_band_minhashes(banded_terms, [*group_cols, "band"])
    # The minimum value identifies the sample, since no other term or level produces that value.
    digits = format_string(
        f"%0{_DIGITS_PER_SAMPLE}x" * _BAND,
        *(
            pmod(xxhash64(f"a_{sample_index}"), 16**_DIGITS_PER_SAMPLE)
            for sample_index in range(_BAND)
        ),
    )
    ordered_digits = sort_array(collect_list(struct("band", digits.alias("digits"))))[
        "digits"
    ]
    return (
        minhashes.groupBy(*group_cols)
        .agg(array_join(ordered_digits, ""))
        .drop("text_hash")
        .toDF(*keys, "fingerprint")
    )


def fingerprint_similarity(
    left: Column, right: Column, num_samples: int = NUM_SAMPLES
) -> Column:
    """Estimate the generalized Jaccard similarity as the fraction of samples on which two fingerprints match."""
    width = lit(_DIGITS_PER_SAMPLE)
    starts = sequence(lit(1), lit(num_samples * _DIGITS_PER_SAMPLE), width)
    return (
        size(
            F.filter(
                starts,
                lambda start: left.substr(start, width) == right.substr(start, width),
            )
        )
        / num_samples
    )


def _weighted_terms(
    texts: DataFrame, passthrough_cols: Sequence[str], seed: int
) -> DataFrame:
    """Explode texts into rows with distinct term hashes in `term_N`, and repeated terms in `term` with their `weight`.

    A term's weight is its frequency, computed as its run length in the text's sorted hashes.
    """
    words = regexp_extract_all(lower("text"), lit(_TERM), 0)
    hashes = sort_array(transform(words, lambda word: xxhash64(lit(seed), word)))
    run_indices = (
        f"least(row * {_TERMS_PER_ROW} + {n}, last_run)" for n in range(_TERMS_PER_ROW)
    )
    return (
        texts.select(*passthrough_cols, hashes.alias("terms"))
        .selectExpr(*passthrough_cols, "IF(size(terms) = 0, array(0L), terms) AS terms")
        .selectExpr(
            "*",
            "filter(sequence(0, size(terms)), i -> NOT get(terms, i - 1) <=> get(terms, i)) AS edges",
        )
        .selectExpr("*", "size(edges) - 2 AS last_run")
        .selectExpr(
            "*",
            "filter(sequence(0, last_run), run -> edges[run + 1] - edges[run] > 1) AS repeated",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(repeated) - 1, int(last_run / {_TERMS_PER_ROW})))) AS row",
        )
        .selectExpr("*", "coalesce(get(repeated, row), 0) AS run")
        .selectExpr(
            *passthrough_cols,
            "terms[edges[run]] AS term",
            "IF(row < size(repeated), edges[run + 1] - edges[run], 1) AS weight",
            *(
                f"terms[edges[{run_index}]] AS term_{n}"
                for n, run_index in enumerate(run_indices)
            ),
        )
    )


def _compute_band_minhashes(terms: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the minimum value `a` over a text's terms for each sample in a band.

    Ioffe's method draws r and c from Gamma(2, 1) and a uniform b, quantizes a weight S to level t = floor(ln(S) / r + b),
    and computes a = c / exp(r (t - b + 1)). A Gamma(2, 1) variate is the sum of two exponentials, and either one's
    fraction of that sum is uniform. So with uniform u, v and w, and e = -ln(u), the following draws are equivalent:

        c = e - ln(v)      r (1 - b) = ln(c / e)      r b = -ln(w)

    With g = exp(r), the level is floor(log(S / w) / log(g)) and a = e / g^t. At level 0 the maximum u minimizes a, so
    no per-term logarithm is needed. Only repeated terms can reach a higher level (usually 1), where a is smaller.
    """

    def build_uniform_expr(draw_index: int, *term_cols: str) -> str:
        hashes = [
            f"xxhash64({term_col} ^ (band + {draw_index}))" for term_col in term_cols
        ]
        max_hash = f"greatest({', '.join(hashes)})" if len(hashes) > 1 else hashes[0]
        return f"((shiftright({max_hash}, 11) | 1) * {2.0**-53}D + 0.5D)"

    def render_sample(template: str, n: int) -> str:
        u, v, w = (
            build_uniform_expr(_NUM_DRAWS * n + draw, "term")
            for draw in range(_NUM_DRAWS)
        )
        greatest_u = build_uniform_expr(
            _NUM_DRAWS * n, *(f"term_{index}" for index in range(_TERMS_PER_ROW))
        )
        return template.format(n=n, u=u, v=v, w=w, greatest_u=greatest_u)

    def render_band(template: str) -> list[str]:
        return [render_sample(template, n) for n in range(_BAND)]

    above_level_0 = """
        CASE WHEN weight = 1 OR weight < g_{n} * w_{n} THEN NULL
            WHEN weight < g_{n} * g_{n} * w_{n} THEN e_{n} / g_{n}
            ELSE e_{n} / pow(g_{n}, floor(log(g_{n}, weight / w_{n})))
        END AS a_{n}
    """
    return (
        terms.selectExpr(
            "*",
            *render_band("IF(weight > 1, -ln({u}), NULL) AS e_{n}"),
            *render_band("{w} AS w_{n}"),
        )
        .selectExpr(
            "*",
            *render_band(
                "IF(weight > 1, (e_{n} - ln({v})) / (e_{n} * w_{n}), NULL) AS g_{n}"
            ),
        )
        .selectExpr(
            *group_cols,
            *render_band("{greatest_u} AS u_{n}"),
            *render_band(above_level_0),
        )
        .groupBy(*group_cols)
        .agg(*map(expr, render_band("least(-ln(max(u_{n})), min(a_{n})) AS a_{n}")))
    )
