"""Format conversations as training windows that fit a token budget, using only Spark SQL.

Each turn is rendered as `<turn>role<says>text</turn>` followed by a newline. To prevent turn
injection, roles and texts are escaped by doubling backslashes and inserting a backslash after the
`<` of each marker.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.tables import semi_join_keys, anti_join_keys, sanitise_text
from tallymill.operators.ranking import running_totals
from tallymill.sources.folders import materialize

OPEN = "<turn>"
SAYS = "<says>"
CLOSE = "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"

# Per-turn token overhead: three markers plus the role.
TEMPLATE_TOKENS = 4


@dataclass(frozen=True)
class TokenBudget:
    """Limits on a window's total `tokens` and on the history it repeats from earlier windows.

    Windows are also split every `section_turns` turns so that long conversations are distributed
    across tasks. The system turn and history carry over section boundaries like any other window
    boundary.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    section_turns: int = 512


def format_windows(
    turns_df: DataFrame,
    budget: TokenBudget = TokenBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into one row per training window.

    A window contains the system turn, if the conversation starts with one, then as much history as
    the budget allows, then as many new turns as fit. Every turn is new in exactly one window.

    - `first_turn`: zero-based index of the first new turn within the conversation
    - `n_repeated`: number of leading turns repeated from earlier windows
    - `text`, `n_tokens`: the formatted turns and their token count
    - `loss_spans`: `start` and exclusive `end` offsets, in code points, of the new assistant texts
    - `over_budget`: whether a turn exceeds the budget even without history; it is not truncated

    `token_count` gives each row's token count and defaults to counting words and punctuation marks.
    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are separate turns.
    Null roles and texts are treated as empty, and null counts as 0. Rows with a null `conv_id` form
    a single conversation. Other columns are ignored, and empty input produces empty output.
    """
    if token_count is None:
        token_count = F.regexp_count(sanitise_text(), F.lit(r"[\p{L}\p{M}\p{N}]++|\S"))
    cleaned_df = turns_df.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitise_text("role").alias("role"),
        sanitise_text().alias("text"),
        (F.coalesce(token_count.cast("bigint"), F.lit(0)) + TEMPLATE_TOKENS).alias(
            "tokens"
        ),
    )
    return _render_windows(
        _split_into_windows(_build_sections(cleaned_df, budget), budget), budget
    )


def escape(text: Column) -> Column:
    """Escape backslashes and turn markers. Reversible with `unescape`."""
    backslash_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(backslash_escaped, r"<(?=turn>|says>|/turn>)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse `escape` to restore the original text."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(text: Column) -> Column:
    """Parse a formatted window into an array of structs with `role` and `text` fields."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, SAYS, 1), F.lit(len(OPEN) + 1))
        content = F.substring_index(turn, SAYS, -1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(F.array_remove(F.split(text, CLOSE), ""), parse_turn)


def extract_masked_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each of a window's loss spans."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _build_sections(df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Collect sorted `turns` per `section`. `own` is false for turns from earlier sections."""
    turn_counts_df = df.groupBy("conv_id").count()
    long_convs_df = materialize(
        turn_counts_df.filter(F.col("count") > budget.section_turns)
    )
    assigned_df = anti_join_keys(df, long_convs_df, "conv_id").withColumns(
        {"section": F.lit(0).cast("bigint"), "own": F.lit(True)}
    )
    if not long_convs_df.isEmpty():
        assigned_df = assigned_df.unionByName(
            _assign_turns_to_sections(
                semi_join_keys(df, long_convs_df, "conv_id"), budget
            )
        )
    turn = F.struct("own", "unnumbered", "turn", "role", "text", "tokens")
    sorted_turns = F.sort_array(F.collect_list(turn))
    return assigned_df.groupBy("conv_id", "section").agg(sorted_turns.alias("turns"))


def _assign_turns_to_sections(df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Assign each turn of a long conversation to its section and any that may use it as context."""
    order_cols = ["unnumbered", "turn", "role", "text"]
    ranked_df = running_totals(
        df.withColumn("turns", F.lit(1)), ["conv_id"], order_cols, ["turns"]
    )
    index = F.col("turns_before")
    last_index = F.col("turns_total") - 1
    needed_until = F.when(
        (index == 0) & (F.col("role") == SYSTEM), last_index
    ).otherwise(F.least(index + budget.history_turns, last_index))
    own_section, last_section = (
        F.floor(i / budget.section_turns) for i in (index, needed_until)
    )
    exploded_df = ranked_df.withColumn(
        "section", F.explode(F.sequence(own_section, last_section))
    )
    return exploded_df.select(
        *df.columns, "section", (F.col("section") == own_section).alias("own")
    )


def _split_into_windows(sections_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Split each section into window rows with `turns`, `first_turn` and `n_repeated`."""
    turns, n_system, n_carried, spans = map(
        F.col, ("turns", "system", "carried", "spans")
    )
    section_stats_df = sections_df.withColumns(
        {
            "before": _prefix_sums(turns["tokens"]),
            "system": (turns[0]["role"] == SYSTEM).cast("int"),
            "carried": F.size(F.array_remove(turns["own"], True)),
        }
    )

    def build_window(span: Column, window_index: Column) -> Column:
        end = F.coalesce(F.get(spans, window_index + 1)["start"], F.size(turns))
        body_turns = F.slice(turns, span["history"] + 1, end - span["history"])
        is_first_window = (F.col("section") == 0) & (window_index == 0)
        first_turn = F.col("section") * budget.section_turns + span["start"] - n_carried
        n_repeated = n_system + span["start"] - span["history"]
        return F.struct(
            F.when(is_first_window, 0).otherwise(first_turn).alias("first_turn"),
            F.when(is_first_window, 0).otherwise(n_repeated).alias("n_repeated"),
            F.concat(F.slice(turns, 1, n_system), body_turns).alias("turns"),
        )

    spans_df = section_stats_df.withColumn("spans", _compute_window_spans(budget))
    return spans_df.select("conv_id", F.inline(F.transform(spans, build_window)))


def _compute_window_spans(budget: TokenBudget) -> Column:
    """Return the in-section start indices of each window's `history` and new turns (`start`)."""
    offsets = F.col("before")
    n_system = F.col("system")
    n_turns = F.size("turns")

    def fits_budget(first: Column, last: Column) -> Column:
        return (
            offsets[n_system] + F.get(offsets, last + 1) - offsets[first]
            <= budget.tokens
        )

    def open_window(start: Column) -> Column:
        earliest = F.greatest(n_system, start - budget.history_turns)
        valid_starts = F.filter(
            F.sequence(earliest, start),
            lambda i: fits_budget(i, start)
            & (offsets[start] - offsets[i] <= budget.history_tokens),
        )
        history_start = F.coalesce(F.array_min(valid_starts), start)
        return F.struct(history_start.alias("history"), start.alias("start"))

    def add_turn(spans: Column, index: Column) -> Column:
        turn_fits = fits_budget(F.element_at(spans, -1)["history"], index)
        return F.when(turn_fits, spans).otherwise(
            F.concat(spans, F.array(open_window(index)))
        )

    first_new_index = F.greatest(n_system, F.col("carried"))
    remaining_indices = F.filter(
        F.sequence(F.lit(0), n_turns - 1), lambda i: i > first_new_index
    )
    return F.aggregate(
        remaining_indices, F.array(open_window(first_new_index)), add_turn
    )


def _render_windows(windows_df: DataFrame, budget: TokenBudget) -> DataFrame:
    parts, offsets = F.col("parts"), F.col("offsets")

    def render_turn(turn: Column, index: Column) -> Column:
        return F.struct(
            F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(SAYS)).alias("head"),
            F.concat(escape(turn["text"]), F.lit(CLOSE)).alias("body"),
            ((turn["role"] == ASSISTANT) & (index >= F.col("n_repeated"))).alias(
                "target"
            ),
        )

    def build_loss_span(turn: Column, index: Column) -> Column:
        start = offsets[index] + F.length(turn["head"])
        end = offsets[index + 1] - len(CLOSE)
        return F.when(turn["target"], F.struct(start.alias("start"), end.alias("end")))

    lengths = F.transform(
        parts, lambda turn: F.length(turn["head"]) + F.length(turn["body"])
    )
    texts = F.transform(parts, lambda turn: F.concat(turn["head"], turn["body"]))
    n_tokens = F.aggregate(
        "turns.tokens", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        windows_df.withColumns(
            {"parts": F.transform("turns", render_turn), "n_tokens": n_tokens}
        )
        .withColumn("offsets", _prefix_sums(lengths))
        .select(
            "conv_id",
            "first_turn",
            "n_repeated",
            F.array_join(texts, "").alias("text"),
            "n_tokens",
            F.array_compact(F.transform(parts, build_loss_span)).alias("loss_spans"),
            (F.col("n_tokens") > budget.tokens).alias("over_budget"),
        )
    )


def _prefix_sums(values: Column) -> Column:
    """Return the exclusive prefix sums of an array, followed by its total."""
    return F.aggregate(
        values,
        F.array(F.lit(0).cast("bigint")),
        lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
    )
