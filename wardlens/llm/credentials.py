"""Secret scanning that correlates the parts of a credential, using only Spark SQL functions.

Strong matches are reported on their own. Weak matches, such as a username, a host or a random
40-character string, are only sensitive in combination. They are reported only when an interval
join finds a complementary part nearby in the same scope.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.frames import let, stored, select_texts, join_aggregate

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for leftmost non-overlapping `pattern` matches that contain a `valid` match."""

    kind: str
    role: str
    pattern: str
    valid: str = ""
    weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_UNQUOTED_CHAR = r"""[^\s"'<>,;]"""

# Rule order breaks ties between spans with the same start offset.
RULES = (
    SecretRule(
        "assign",
        SECRET,
        f"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR}+",
        valid=f"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR}{{12}}",
    ),
    SecretRule("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", SECRET, "[0-9a-f]{16,}"),
    SecretRule(
        "identifier",
        IDENTIFIER,
        r"ASIA[A-Z0-9]{16}\b|(?i:user(?:_?name|_?id)?|login|(?:client|app|key|account)_?s?id)"
        rf"{_ASSIGNMENT_PATTERN}(?!AKIA){_UNQUOTED_CHAR}{{3,}}",
        weak=True,
    ),
    SecretRule(
        "password",
        SECRET,
        rf"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret(?:_access)?(?:_?key)?|token|api_?key)"
        rf"{_ASSIGNMENT_PATTERN}{_UNQUOTED_CHAR}{{4,}}",
        # Exclude variable references and masked values, which do not expose a secret.
        valid=rf"""^[A-Za-z_]+{_ASSIGNMENT_PATTERN}[^\s"'$%*{{]""",
        weak=True,
    ),
    SecretRule(
        "random",
        SECRET,
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}",
        valid="^(?!//)(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    SecretRule(
        "endpoint",
        ENDPOINT,
        rf"(?<![a-z])(?:jdbc:)?[a-z][a-z0-9+]{{1,15}}+://{_UNQUOTED_CHAR}+"
        rf"|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_UNQUOTED_CHAR}{{3,}}",
        weak=True,
    ),
)

# A scope ends at a blank line or a config file section header.
SCOPE_BREAK_PATTERN = r"\n[\x20\t\r]*+(?:\n|\[[\w .-]{1,64}\])"

_BREAK_KIND = "break"


def find_secrets(
    docs_df: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    reach: int = 200,
    scope_break_pattern: str = SCOPE_BREAK_PATTERN,
) -> DataFrame:
    """Return `doc_id` and `spans` (`kind`, `start`, `end`, `weak`) for every row.

    Spans are sorted by start offset, then by rule. Offsets are in code points and `end` is
    exclusive. A weak secret requires an identifier or endpoint, and a weak identifier or endpoint
    requires a secret, within `reach` code points and not overlapping it. Weak candidates contained
    in a strong span are redundant and are dropped.

    Null or empty texts produce no spans, and texts are never truncated. Null IDs and duplicate rows
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    rules = [*rules, SecretRule(_BREAK_KIND, _BREAK_KIND, scope_break_pattern)]
    matches = F.concat(
        *(
            _find_rule_matches(F.col("text"), rule, rule_index)
            for rule_index, rule in enumerate(rules)
        )
    )
    scanned_df = select_texts(docs_df).select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("text_key"),
        matches.alias("matches"),
    )
    scanned_df = stored(scanned_df, "secret-matches")
    parts_df = _parts(scanned_df, rules)
    findings_df = parts_df.filter("NOT weak").unionByName(
        _find_paired_weak_parts(parts_df, reach)
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rule", "end", "kind", "weak"))
    )
    spans_df = findings_df.groupBy("text_key").agg(sorted_spans.alias("spans"))
    return join_aggregate(scanned_df, spans_df, "text_key", "left").select(
        "doc_id",
        F.transform(
            F.coalesce("spans", F.array()),
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end", "weak"))
            ),
        ).alias("spans"),
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's matches, each with its length and the gap since the previous match ended."""

    def build_match_structs(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, rule.pattern)).otherwise(
            matches
        )
        return F.zip_with(
            matches,
            F.slice(gaps, 1, F.size(matches)),
            lambda match, gap: F.struct(
                F.lit(rule_index).alias("rule"),
                F.length(gap).alias("gap"),
                F.length(match).alias("length"),
                match.rlike(rule.valid).alias("valid"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), build_match_structs)


def _parts(scanned_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the valid matches in each distinct text, with their offsets and scope index."""
    matches_df = scanned_df.select("text_key", F.posexplode("matches")).select(
        "text_key", "pos", "col.*"
    )
    cumulative_window = Window.partitionBy("text_key").rowsBetween(
        Window.unboundedPreceding, 0
    )
    end_offset = F.sum(F.col("gap") + F.col("length")).over(
        cumulative_window.partitionBy("text_key", "rule").orderBy("pos")
    )
    rule_columns = {
        field: F.get(F.lit([getattr(rule, field) for rule in rules]), F.col("rule"))
        for field in ("kind", "role", "weak")
    }
    return (
        matches_df.distinct()
        .repartition("text_key")
        .withColumns(
            {"end": end_offset, "start": end_offset - F.col("length"), **rule_columns}
        )
        .filter("valid")
        .withColumn(
            "scope",
            F.count_if(F.col("role") == _BREAK_KIND).over(
                cumulative_window.orderBy("start", "rule")
            ),
        )
        .filter(F.col("role") != _BREAK_KIND)
        .select("text_key", "scope", "start", "end", "rule", "kind", "role", "weak")
    )


def _find_paired_weak_parts(parts_df: DataFrame, reach: int) -> DataFrame:
    """Return the weak parts that have a complementary part within `reach` code points.

    The interval join runs as an equi-join on the fixed-width bins that each interval overlaps, so
    the work per part does not grow with the number of parts in its scope.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bounds = (F.col("start") - margin, F.col("end") + margin)
        bins = F.sequence(*(F.floor(bound / (reach + 1)) for bound in bounds))
        return df.withColumn("stretch", F.explode(bins))

    candidates_df = explode_bins(parts_df.filter("weak"), 0).alias("part")
    others_df = explode_bins(parts_df, reach).alias("other")
    join_conditions = [
        F.col(f"part.{key}") == F.col(f"other.{key}")
        for key in ("text_key", "scope", "stretch")
    ]
    is_inside_strong_span = F.expr(
        "NOT other.weak AND other.start <= part.start AND part.end <= other.end"
    )
    distance = F.expr("greatest(other.start - part.end, part.start - other.end)")
    is_complementary = (F.col("part.role") == SECRET) != (F.col("other.role") == SECRET)
    return (
        candidates_df.join(
            others_df, [*join_conditions, is_inside_strong_span], "left_anti"
        )
        .join(
            others_df,
            [*join_conditions, is_complementary, distance.between(0, reach)],
            "left_semi",
        )
        .drop("stretch")
        .distinct()
    )
