"""Find benchmark items in documents, even with other numbers, names or units filled in.

Both sides are cut into words, and every number, name and unit becomes a typed placeholder. Windows
of these templates are hashed and joined. Windows that put an item at the same offset of a document
form an alignment, which counts if it fills the slots consistently. All of it is Spark SQL, and the
documents are scanned once and never shuffled.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.tables import anti_join_keys, sanitise_text
from tallymill.sources.folders import materialize, scratch_space

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Numbers that are written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time and money. Plurals ending in "s" also match.
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne
    milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee degree
""".split()

# Unit abbreviations, and units without a regular plural.
UNIT_FORMS = """
    mm cm km inch inches foot feet ft yd mg kg oz lb lbs ml sec min hr hrs mph kph
    usd eur gbp yen percent celsius fahrenheit kb mb gb tb
""".split()

# Chinese and Japanese do not separate words with spaces, so each character is its own token.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = (
    rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++|[0-9]++(?:[.,][0-9]++)*+|[{_CJK_RANGES}]"
)
# Separators allowed within a single name or number: "Mary Ann", "twenty-one", "1/2", "3:30".
_JOINER_PATTERN = r"^(?:[\s\h]*+[-/\u2010\u2011\u2044]?[\s\h]*+|['\u2019:])\z"

# Estimated broadcast overhead per window and per word, excluding the text itself.
_WINDOW_BYTES, _WORD_BYTES = 128, 32
# Estimated broadcast size of a 64-bit Bloom filter cell, and the number of bits set per key.
_CELL_BYTES, _BITS_PER_KEY = 64, 4


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching a benchmark item in a document.

    Matching windows of `window` words must cover `enough_words` words of the item or the fraction
    `enough_share` of it, whichever is less. An item shorter than a window must match in full, and
    one under `shortest_item` words is ignored as too generic. An alignment with fewer than
    `fixed_words` non-placeholder words across all its windows would fit any list of names or
    numbers, so it must match exactly.
    """

    window: int = 8
    enough_words: int = 13
    enough_share: float = 0.8
    shortest_item: int = 4
    fixed_words: int = 4
    broadcast_bytes: int = 64 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) where the document's `text` contains the item's.

    Rows also include `item_words`, `matched_words` and `reparameterised`, which is true if any slot
    has a different value. Case, whitespace and punctuation are ignored, and texts are never
    truncated. Null and empty texts match nothing. Rows with the same id, including a null id, are
    evaluated together. Other columns are ignored, and the result is empty if either input is empty.

    A name or number may be replaced by one with more or fewer words. Both counts refer to the item.

    The benchmark's windows are broadcast if their estimated size fits in `broadcast_bytes`. Otherwise
    a Bloom filter of that size is broadcast, and the windows that pass it go through a shuffle join.
    """
    with scratch_space(docs.sparkSession) as store:
        index = store(_build_item_windows(benchmark, config))
        text_bytes = F.octet_length(F.array_join("item_values", ""))
        window_bytes = text_bytes + F.col("width") * _WORD_BYTES + _WINDOW_BYTES
        index_bytes, widths = index.agg(
            F.sum(window_bytes), F.collect_set("width")
        ).first()
        windows = _build_document_windows(docs, sorted(widths) or [config.window])
        if (index_bytes or 0) <= config.broadcast_bytes:
            matches = windows.join(F.broadcast(index), "key")
        else:
            candidates = _apply_bloom_filter(windows, index, config.broadcast_bytes)
            matches = candidates.join(index.hint("merge"), "key")
        return materialize(_select_matching_pairs(matches, config))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Summarise the results of `find_leaks` in one row per `doc_id`.

    The columns are `contaminated`, `n_items`, `reparameterised`, and the `item_id` and
    `matched_words` of the longest match. Ties are broken by the smallest `item_id`.
    """
    leaks = find_leaks(docs, benchmark, config)
    matched_words = F.col("matched_words")
    longest_match = F.min(
        F.when(matched_words.isNotNull(), F.struct(-matched_words, "item_id"))
    )
    return (
        docs.select("doc_id")
        .unionByName(leaks, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (F.count(matched_words) > 0).alias("contaminated"),
            F.count(matched_words).alias("n_items"),
            F.coalesce(F.max("reparameterised"), F.lit(False)).alias("reparameterised"),
            longest_match["item_id"].alias("item_id"),
            F.coalesce(F.max(matched_words), F.lit(0)).alias("matched_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents matched by `find_leaks`, preserving all input columns."""
    return anti_join_keys(docs, find_leaks(docs, benchmark, config), "doc_id")


def _build_templates(df: DataFrame, id_col: str) -> DataFrame:
    """Segment each text into upper-case `values` and their `slots` (placeholders or nulls).

    `template` holds the hash of each placeholder or literal word. Capitalisation may indicate a name
    or be purely stylistic, so each segmentation yields two rows: one with name slots and one without.
    """

    def hash_with_names(slot: Column, value: Column) -> Column:
        return F.xxhash64(F.coalesce(slot, value))

    def hash_without_names(slot: Column, value: Column) -> Column:
        return hash_with_names(F.when(slot != NAME, slot), value)

    tokens_df = df.select(
        id_col,
        F.regexp_extract_all(sanitise_text(), F.lit(_WORD_PATTERN), 0).alias("words"),
        F.split(sanitise_text(), _WORD_PATTERN).alias("gaps"),
    )
    normalised_df = tokens_df.withColumn(
        "values", F.transform("words", lambda word: F.upper(word))
    )
    tagged_df = normalised_df.withColumn(
        "slots", F.zip_with("words", "values", _placeholder)
    )
    variants = [
        F.zip_with("slots", "values", hash_fn)
        for hash_fn in (hash_with_names, hash_without_names)
    ]
    return _build_segmentations(tagged_df, id_col).withColumn(
        "template", F.explode(F.array(*variants))
    )


def _build_segmentations(tagged_df: DataFrame, id_col: str) -> DataFrame:
    """Segment each text by word, and again with multi-word names and numbers `joined` in one slot.

    Adjacent names or numbers may also be distinct, so both segmentations are needed. If they are
    identical, one row is returned with a null `joined`. `places` indexes each value's first word.
    """
    values = F.col("values")
    slots = F.col("slots")
    joined = F.col("joined")
    prev_slots = F.concat(F.array(F.lit(None).cast("string")), slots)
    same_type = F.zip_with(slots, prev_slots, lambda slot, prev_slot: slot == prev_slot)
    continues_run = F.zip_with(
        same_type, "gaps", lambda same, gap: F.when(same, gap.rlike(_JOINER_PATTERN))
    )
    has_runs = F.array_contains("goes_on", True)
    joined_flags = F.when(has_runs, F.lit([False, True])).otherwise(
        F.array(F.lit(None).cast("boolean"))
    )
    all_positions = F.sequence(F.lit(0), F.size(values))
    boundaries = F.filter(
        all_positions, lambda position: ~F.get("goes_on", position).eqNullSafe(True)
    )
    starts, ends = (F.slice("places", start, F.size("places") - 1) for start in (1, 2))

    def join_words(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(values, start + 1, end - start), " ")

    joined_slots = F.transform(starts, lambda start: F.get(slots, start))
    return (
        tagged_df.withColumn("goes_on", continues_run)
        .withColumn("joined", F.explode(joined_flags))
        .withColumn("places", F.when(joined, boundaries).otherwise(all_positions))
        .select(
            id_col,
            "joined",
            "places",
            F.size(values).alias("n_words"),
            F.when(joined, F.zip_with(starts, ends, join_words))
            .otherwise(values)
            .alias("values"),
            F.when(joined, joined_slots).otherwise(slots).alias("slots"),
        )
    )


def _placeholder(word: Column, value: Column) -> Column:
    """Return a word's placeholder or null, ignoring context: any capitalised word may be a name."""
    units = [*UNIT_FORMS, *UNIT_WORDS, *[f"{unit}s" for unit in UNIT_WORDS]]
    is_numeric = value < "A"
    return (
        F.when(
            is_numeric | value.isin([number.upper() for number in NUMBER_WORDS]), NUMBER
        )
        .when(value.isin([unit.upper() for unit in units]), UNIT)
        .when(value.startswith(F.substring(word, 1, 1)) & (word != value), NAME)
    )


def _explode_windows(templates: DataFrame) -> DataFrame:
    """Explode each row into sliding windows of `width` tokens, adding their `start` and join `key`.

    Windows use array slices because per-word expressions would generate code too large for the JVM.
    """
    last_start = F.size("values") - F.col("width")
    starts = F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    key = F.xxhash64(_slice_window("template"))
    return templates.withColumn("start", starts).withColumn("key", key)


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, F.col("start") + 1, F.col("width"))


def _build_item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Build each item's windows with its first letter in both cases, as it may start mid-sentence."""
    text = sanitise_text()
    first_char = F.left(text, F.lit(1))
    rest = F.substr(text, F.lit(2))
    case_variants = [
        F.concat(case_fn(first_char), rest) for case_fn in (F.upper, F.lower)
    ]
    distinct_variants = F.array_distinct(F.array(*case_variants))
    items = benchmark.select("item_id", F.explode(distinct_variants).alias("text"))
    placeholder_hashes = [F.xxhash64(F.lit(slot)) for slot in (NUMBER, NAME, UNIT)]
    templates = (
        _build_templates(items, "item_id")
        .withColumn(
            "fixed",
            F.transform("template", lambda word: ~word.isin(placeholder_hashes)),
        )
        .withColumn(
            "telling", F.size(F.array_remove("fixed", False)) >= config.fixed_words
        )
        .withColumn("width", F.least(F.size("values"), F.lit(config.window)))
        .filter(F.size("values") >= config.shortest_item)
    )
    return (
        _explode_windows(templates)
        .select(
            "key",
            "width",
            "telling",
            "item_id",
            F.col("n_words").alias("item_words"),
            F.col("joined").alias("item_joined"),
            F.col("start").alias("item_start"),
            _slice_window("places").alias("item_places"),
            _slice_window("values").alias("item_values"),
            _slice_window("slots").alias("item_slots"),
            _slice_window("fixed").alias("item_fixed"),
        )
        .distinct()
    )


def _build_document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    templates = _build_templates(docs, "doc_id").withColumn(
        "width", F.explode(F.lit(widths))
    )
    values = _slice_window("values").alias("doc_values")
    return _explode_windows(templates).select(
        "key", "doc_id", "joined", "start", values
    )


def _apply_bloom_filter(
    windows: DataFrame, index: DataFrame, filter_bytes: int
) -> DataFrame:
    """Return every window whose `key` is in the index, plus some false positives."""
    key, one = F.col("key"), F.lit(1).cast("bigint")
    bit_positions = [
        F.shiftright(key, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [F.call_function("shiftleft", one, position) for position in bit_positions]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    cell = F.shiftrightunsigned(key, 6 * _BITS_PER_KEY) % max(
        filter_bytes // _CELL_BYTES, 1
    )
    bloom_df = index.groupBy(cell.alias("cell")).agg(F.bit_or(mask).alias("bits"))
    might_contain = (cell == F.col("cell")) & (F.col("bits").bitwiseAND(mask) == mask)
    # Avoid a semi join: Spark would push it below the key projection and rehash the window per bit.
    return windows.join(F.broadcast(bloom_df), might_contain).drop(*bloom_df.columns)


def _select_matching_pairs(matches: DataFrame, config: OverlapConfig) -> DataFrame:
    """Aggregate alignments by document and item, and keep the pairs that meet the overlap threshold.

    A verbatim copy can also align with substitutions, if it is shifted or a preceding name is merged
    with one of its own. A pair is therefore only `reparameterised` if some word requires a
    substitution to match, or if the best alignment uses one.
    """
    min_words = F.least(
        F.lit(config.enough_words), F.col("item_words") * config.enough_share
    )
    matched_words = F.size(F.collect_set("place"))
    literal_words = F.size(
        F.collect_set(F.when(F.col("step") < F.col("literal_words"), F.col("place")))
    )
    rank = F.struct(F.size("places"), ~F.col("joined"), "reparameterised")
    return (
        _compute_alignments(matches, config)
        .withColumn("rank", rank)
        .select("*", F.posexplode("places").alias("step", "place"))
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("item_words").alias("item_words"),
            matched_words.alias("matched_words"),
            ((matched_words > literal_words) | F.max("rank")["reparameterised"]).alias(
                "reparameterised"
            ),
        )
        .filter(F.col("matched_words") >= min_words)
    )


def _compute_alignments(matches: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compute an item's matched word positions (`places`) per segmentation and document offset.

    Unless the substitutions are consistent and the alignment has enough fixed words, only exactly
    matching windows count. Their positions are the first `literal_words` entries of `places`.
    """
    is_literal = F.col("item_values") == F.col("doc_values")
    same_segmentation = F.coalesce(F.col("joined") == F.col("item_joined"), F.lit(True))
    zipped = F.arrays_zip(
        "item_places", "item_slots", "item_fixed", "item_values", "doc_values"
    )
    token_pairs = matches.filter(
        same_segmentation & (F.col("telling") | is_literal)
    ).select(
        "doc_id",
        "item_id",
        "item_words",
        F.coalesce("joined", "item_joined", F.lit(False)).alias("joined"),
        (F.col("start") - F.col("item_start")).alias("offset"),
        is_literal.alias("literal"),
        F.inline(zipped).alias("first", "slot", "fixed", "old", "new"),
    )
    first, position = F.col("first"), F.col("place")
    last = first + F.regexp_count("old", F.lit(" "))
    at_start = (first == 0).alias("opens")
    at_end = (last == F.col("item_words") - 1).alias("closes")
    substitution = F.when(
        F.col("slot").isNotNull(), F.struct("slot", "old", "new", at_start, at_end)
    )
    alignment_keys = ["doc_id", "item_id", "item_words", "joined", "offset"]
    is_valid = F.col("counts")
    literal_positions = F.col("literal_places")
    all_positions = F.array_union(literal_positions, "places")
    return (
        token_pairs.withColumn("place", F.explode(F.sequence(first, last)))
        .groupBy(*alignment_keys)
        .agg(
            F.collect_set(position).alias("places"),
            F.collect_set(F.when(F.col("literal"), position)).alias("literal_places"),
            F.size(F.collect_set(F.when(F.col("fixed"), position))).alias("fixed"),
            F.collect_set(substitution).alias("fillings"),
            F.min("literal").alias("literal"),
        )
        .withColumn(
            "counts",
            (F.col("fixed") >= config.fixed_words)
            & _is_consistent_substitution("fillings"),
        )
        .select(
            *alignment_keys,
            F.when(is_valid, all_positions)
            .otherwise(literal_positions)
            .alias("places"),
            F.size(literal_positions).alias("literal_words"),
            (is_valid & ~F.col("literal")).alias("reparameterised"),
        )
    )


def _is_consistent_substitution(substitutions_col: str) -> Column:
    """Check that each `old` value maps to one `new` value and that distinct names stay distinct.

    A slot at either end of the item may have been merged with adjacent words in the document, as in
    "Then Mary Ann". This is treated as consistent with "Mary Ann" elsewhere.
    """

    def extends_past_item(sub: Column) -> Column:
        def contains_value(other: Column) -> Column:
            at_start = sub["opens"] & sub["new"].endswith(
                F.concat(F.lit(" "), other["new"])
            )
            at_end = sub["closes"] & sub["new"].startswith(
                F.concat(other["new"], F.lit(" "))
            )
            return (sub["old"] == other["old"]) & (at_start | at_end)

        return (sub["opens"] | sub["closes"]) & F.exists(
            substitutions_col, contains_value
        )

    def count_distinct(subs: Column, *fields: str) -> Column:
        keys = F.transform(
            subs, lambda sub: F.concat_ws("|", *(sub[field] for field in fields))
        )
        return F.size(F.array_distinct(keys))

    within_item = F.filter(substitutions_col, lambda sub: ~extends_past_item(sub))
    names = F.filter(within_item, lambda sub: sub["slot"] == NAME)
    is_unambiguous = count_distinct(within_item, "old", "new") == count_distinct(
        within_item, "old"
    )
    return is_unambiguous & (
        count_distinct(names, "old", "new") == count_distinct(names, "new")
    )
