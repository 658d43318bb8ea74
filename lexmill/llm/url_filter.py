"""Allow or block URLs using pattern rules, without evaluating every rule against every URL.

A pattern consists of a host, a path and a query, each optional: ``example.org/en/?ref=``.
It matches that host and its subdomains, with a prefix match on the rest of the URL. ``*`` matches
any text within one component, ``^`` a token boundary, and a trailing ``$`` the end of the last
component. A token is a run of ASCII letters and digits. Only hosts are case-insensitive (for A-Z).

Each rule is indexed by the rarest token that a matching URL must contain. Joining on a URL's tokens
yields its candidate rules, and only their regular expressions are evaluated.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.llm.columns import as_text, join_lookup
from lexmill.operators.distribution import join_summary, broadcast_if_small
from lexmill.sources.workspace import staged

VERDICTS = ("allow", "block")
URL_PARTS = r"([^/?#]*)([^?#]*)([^#]*)"

TOKEN = "[0-9a-z]+"
WHOLE_TOKEN = "(?<![0-9a-z*])[0-9a-z]++(?![*])"
TOKEN_BOUNDARY = "(?:(?<![0-9A-Za-z])|(?![0-9A-Za-z]))"
# Added to every URL's tokens. Rules with no whole token, such as ``*ad*``, are indexed by it.
CATCH_ALL_TOKEN = ""


def apply_url_rules(
    df: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    as_written: bool = False,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best-matching ``pattern`` and ``verdict``.

    ``rules`` has the columns ``pattern``, ``verdict`` and ``priority``. Among matching rules, the
    highest priority wins, then the longest pattern, then ``block``. If none matches, ``pattern`` is
    null and the verdict is ``default``. Small rule sets are broadcast; larger ones are shuffled.

    Unless ``as_written`` is set, URLs are normalized before matching to prevent rule evasion: user
    info, port and trailing dots are stripped from the host, and an empty path becomes ``/``.

    The host starts after the first ``://``. Null URLs and URLs without it get an empty host and
    path. Rules without a pattern or verdict are ignored, duplicates have no effect, and a null
    priority counts as 0. Verdicts other than ``allow`` and ``block`` raise an error. URLs are never
    truncated. Every row gets a result, existing columns with the output names are overwritten, and
    empty input produces empty output.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    host, path, query = _parts(as_text(url), "://")
    address = F.concat(host, path, query)
    if not as_written:
        hostname = F.regexp_replace(F.substring_index(host, "@", -1), r":[0-9]*+\z", "")
        normalized_path = F.when(path == "", "/").otherwise(path)
        address = F.concat(F.rtrim(hostname, F.lit(".")), normalized_path, query)
    addresses = df.select(address.alias("address"))
    rule_index = staged(index_rules(rules, addresses), "url-rules")

    matches_df = candidates(addresses, rule_index).filter(
        F.regexp_like("address", F.col("regex"))
    )
    precedence = F.struct("priority", F.length("pattern"), "verdict", "pattern")
    joined_df, rule_col = join_lookup(
        df, address, matches_df.groupBy("address").agg(F.max(precedence))
    )
    verdict = F.coalesce(F.col(rule_col)["verdict"], F.lit(default))
    output_cols = {
        "host": host,
        "path": path,
        "pattern": F.col(rule_col)["pattern"],
        "verdict": verdict,
    }
    return joined_df.withColumns(output_cols).drop(rule_col)


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and ``token``: its whole token found in the fewest URLs.

    ``addresses`` has a single column, ``address``, holding a URL's host, path and query.
    """
    pattern = F.col("pattern")
    verdict = F.col("verdict")
    verdict_error = F.raise_error(
        F.concat(F.lit("a URL rule has the unknown verdict "), verdict)
    )
    valid_rules = rules.filter((pattern != "") & verdict.isNotNull()).select(
        pattern,
        F.when(verdict.isin(*VERDICTS), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
        F.zeroifnull("priority").alias("priority"),
    )
    rule_tokens = valid_rules.withColumn(
        "token", F.explode_outer(_whole_tokens(pattern))
    )
    token_lookup = broadcast_if_small(rule_tokens.select("token"))
    frequencies = (
        _explode_tokens(addresses)
        .join(token_lookup, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    return (
        join_summary(rule_tokens, frequencies, ["token"])
        .groupBy(*valid_rules.columns)
        .agg(
            F.coalesce(F.min(sort_key)["token"], F.lit(CATCH_ALL_TOKEN)).alias("token")
        )
        .withColumn("regex", _pattern_to_regex(pattern))
    )


def candidates(addresses: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join each address to its candidate rules from ``index_rules``, on ``token``."""
    return _explode_tokens(addresses).join(broadcast_if_small(rule_index), "token")


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parts(text: Column, prefix: str) -> tuple[Column, Column, Column]:
    host, path, query = (
        F.regexp_extract(text, prefix + URL_PARTS, group) for group in (1, 2, 3)
    )
    return _lower(host), path, query


def _explode_tokens(addresses: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all(_lower(F.col("address")), F.lit(TOKEN), 0)
    return addresses.withColumn(
        "token", F.explode(F.array_union(tokens, F.lit([CATCH_ALL_TOKEN])))
    )


def _whole_tokens(pattern: Column) -> Column:
    """Extract the tokens that cannot be extended by a wildcard or a path or query prefix match."""
    host, path, query = _parts(pattern, "^")
    trailing_wildcard = F.when(F.concat(path, query) != "", "*").otherwise("")
    normalized_pattern = _lower(F.concat(host, path, query, trailing_wildcard))
    return F.regexp_extract_all(normalized_pattern, F.lit(WHOLE_TOKEN), 0)


def _pattern_to_regex(pattern: Column) -> Column:
    def translate_part(part: Column, wildcard_regex: str) -> Column:
        escaped = F.regexp_replace(part, r"[\p{Punct}&&[^*^]]", r"\\$0")
        with_boundaries = F.replace(escaped, F.lit("^"), F.lit(TOKEN_BOUNDARY))
        return F.replace(with_boundaries, F.lit("*"), F.lit(wildcard_regex))

    host, path, query = _parts(F.regexp_replace(pattern, r"\$\z", ""), "^")
    host = F.when(host == "", "*").otherwise(host)
    path = F.when((path == "") & (query != ""), "*").otherwise(path)
    return F.concat(
        F.when(host.startswith("*"), r"(?s)\A").otherwise(r"(?s)\A(?:[^/?]*\.)?"),
        translate_part(host, "[^/?]*"),
        F.lit("(?![^/?])"),
        translate_part(path, "[^?]*"),
        translate_part(query, ".*"),
        F.when(~pattern.endswith("$"), "")
        .when(query == "", "(?![^?])")
        .otherwise(r"\z"),
    )
