"""Finding benchmark items in a corpus, also with other numbers, names or units put in.

Texts and items are reduced to *templates*: their tokens in lower case, with a typed placeholder
for each number, name and unit. Windows of the two are hash-joined, and the windows that line up
with one item at one offset form a match. A match with changed slots must fill them consistently:
equal values in the item stay equal, and different names stay different. That tells a question
with new parameters from text that merely has the same shape. Only built-in functions are used.

A new value may have another length, as "twenty-five" for "12". So every text is also read *folded*,
with each run of equal placeholders as one slot, and the reading that covers more of an item counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    endswith,
    exists,
    explode,
    forall,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    split,
    startswith,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyweir.operators.skew import lookup_join
from tallyweir.session import freeze

WINDOW_TOKENS = 8
MIN_MATCH_TOKENS = 13
MIN_LITERAL_TOKENS = 3

TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{N}+(?:[.,/:]\p{N}+){0,6}|[%°\p{Sc}]"
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English words for numbers, common units, and words that open a sentence without being names.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    " sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety"
    " hundred thousand million billion dozen"
).split()
UNITS = (
    "% ° $ € £ ¥ percent degree degrees dollar dollars euro euros cent cents"
    " mm cm km meter meters metre metres kilometer kilometers kilometre kilometres"
    " inch inches ft foot feet yard yards mile miles mph"
    " mg kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons"
    " ml liter liters litre litres cup cups gallon gallons"
    " second seconds minute minutes hour hours day days week weeks month months year years"
).split()
SENTENCE_STARTERS = (
    "after an and are as at because before but by calculate can did do does each every find for"
    " from he her his how if in is it its of on she so solve suppose that the their then there"
    " these they this to was we what when where which while who why with you"
).split()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    min_match_tokens: int = MIN_MATCH_TOKENS,
) -> DataFrame:
    """Every place where a whole ``text`` follows an item for ``min_match_tokens``, or all of it.

    ``benchmark`` has ``item_id`` and ``text``. A match has ``doc_id``, ``item_id``, its
    ``first_token`` in the document (from 0), ``n_tokens``, ``n_changed_slots`` and ``is_leak``. It
    is a leak if enough of it is verbatim, or its slots are consistent. Case, punctuation and white
    space are ignored. Slots alone have the shape of any table of figures, so a match that is not
    verbatim needs ``MIN_PLAIN_TOKENS`` other tokens, or just one if it covers the whole item.

    An item shorter than one window is too little for a template, and matches whole and verbatim.

    Null texts, rows with a null ``doc_id`` and items without a token match nothing.
    Repeated rows count once, rows with equal ids are matched one by one, and an item with a null
    id is matched like any other. Other columns are ignored.
    """
    if not 1 <= window_tokens <= min_match_tokens:
        raise ValueError(
            "a window needs a token or more, and cannot be longer than a match"
        )
    items = benchmark.select("item_id", "text").distinct()
    width = greatest(lit(1), least(F.size("tokens"), lit(window_tokens)))
    items = _build_windows(
        items.withColumn("item_print", xxhash64("text")), array(width)
    )
    is_as_written = col("is_literal") & ~col("is_folded")
    items = items.filter(is_as_written | (col("size") >= window_tokens))
    own = ("at", "is_literal", "size", "width", "tokens", "shape", "starts")
    items = freeze(items.withColumnsRenamed({name: f"item_{name}" for name in own}))

    # Every match has a window that is verbatim or not all slots, so only those raise suspicion.
    telling = items.filter(
        col("item_is_literal") | ~forall("item_shape", _is_placeholder)
    )
    template = when(col("is_folded"), "folded").otherwise("shape")
    keyed_by = when(col("item_is_literal"), "tokens").otherwise(template)
    in_use = telling.select(keyed_by, "item_width").distinct().collect()
    kinds = sorted({("tokens", window_tokens), *map(tuple, in_use)})
    widths = lit(sorted({width for _, width in kinds}))

    # The first pass moves only ids and hashes. Tokens are compared for the suspects alone.
    texts = docs.select("doc_id", "text")
    keys = _window_keys(texts, kinds)
    suspects = lookup_join(keys, telling.select("key").distinct(), ["key"], "left_semi")
    texts = lookup_join(
        texts, suspects.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    windows = _build_windows(texts.withColumn("print", xxhash64("text")), widths)
    return _score_matches(
        lookup_join(windows, items, ["key", "is_folded"]), min_match_tokens
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    min_match_tokens: int = MIN_MATCH_TOKENS,
) -> DataFrame:
    """The rows, unchanged, whose ``doc_id`` has no leak. A null id stands for its text."""
    name = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    rows = docs.select(name.alias("doc_id"), "text", struct("*").alias("row"))
    leaks = find_contamination(rows, benchmark, window_tokens, min_match_tokens).filter(
        "is_leak"
    )
    leaky = leaks.select("doc_id").distinct()
    return lookup_join(rows.drop("text"), leaky, ["doc_id"], "left_anti").select(
        "row.*"
    )


def _is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _to_template_token(written: Column, lower: Column) -> Column:
    # Most tokens start with a small ASCII letter, and are spared both patterns.
    return (
        when(
            lower.isin(NUMBER_WORDS + UNITS),
            when(lower.isin(UNITS), UNIT).otherwise(NUMBER),
        )
        .when(written.between("a", "{"), lower)
        .when(written.rlike(r"^\p{Lu}\p{Ll}") & ~lower.isin(SENTENCE_STARTERS), NAME)
        .when(written.rlike(r"^\p{N}"), NUMBER)
        .otherwise(lower)
    )


def _is_value_start(token: Column, at: Column) -> Column:
    """Whether the ``token`` at a place in ``shape`` does not just continue the slot before it."""
    return ~(_is_placeholder(token) & token.eqNullSafe(get("shape", at - 1)))


def _tokenise(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its ``tokens`` and their ``shape`` as a template."""
    kept = texts.drop("text").columns
    return (
        texts.select(
            *kept, regexp_extract_all("text", lit(TOKEN_PATTERN), 0).alias("written")
        )
        .withColumn("tokens", transform("written", F.lower))
        .select(
            *kept,
            "tokens",
            zip_with("written", "tokens", _to_template_token).alias("shape"),
        )
    )


def _window_hash(column: str, width: int) -> Column:
    return xxhash64(*(get(column, col("at") + place) for place in range(width)))


def _window_keys(texts: DataFrame, kinds: list[tuple[str, int]]) -> DataFrame:
    """The ``key`` of every window of each kind, which is a column and a width."""
    last = F.size("tokens") - 1
    return (
        _tokenise(texts)
        .withColumn("folded", F.filter("shape", _is_value_start))
        .withColumn("at", explode(when(last >= 0, sequence(lit(0), last))))
        .select(
            "doc_id",
            explode(array(*(_window_hash(*kind) for kind in kinds))).alias("key"),
        )
    )


def _token_variants(texts: DataFrame) -> DataFrame:
    """Each text token by token, and folded. ``starts`` and ``size`` count unfolded tokens."""
    size = F.size("tokens")
    places = transform("shape", lambda _, at: at)

    def value(start: Column, number: Column) -> Column:
        run = sequence(start, coalesce(get("starts", number + 1), size) - 1)
        return array_join(transform(run, lambda at: get("tokens", at)), " ")

    unfolded = struct(
        lit(False).alias("is_folded"), "tokens", "shape", places.alias("starts")
    )
    folded = struct(
        lit(True).alias("is_folded"),
        transform("starts", value).alias("tokens"),
        F.filter("shape", _is_value_start).alias("shape"),
        "starts",
    )
    kept = texts.drop("text").columns
    return (
        _tokenise(texts)
        .withColumn(
            "starts", F.filter(places, lambda at: _is_value_start(get("shape", at), at))
        )
        .select(*kept, size.alias("size"), inline(array(unfolded, folded)))
    )


def _build_windows(texts: DataFrame, widths: Column) -> DataFrame:
    """Both readings' windows of all ``widths``, with ``tokens``, ``shape``, ``starts`` and ``key``.

    A window with slots comes twice, keyed by its template and by its literal tokens, since a change
    of case can hide which words are names.
    """
    literal = col("literal")
    template = col("template")
    width = col("width")
    sliced = ("tokens", "shape", "starts")
    last = F.size("tokens") - width
    keyings = when(literal == template, lit([True])).otherwise(lit([True, False]))
    return (
        _token_variants(texts)
        .withColumn("width", explode(widths))
        .withColumn("at", explode(when(last >= 0, sequence(lit(0), last))))
        .withColumns({name: F.slice(name, col("at") + 1, width) for name in sliced})
        # An array hashes like its elements in a row, so these keys equal those of the first pass.
        .withColumns({"literal": xxhash64("tokens"), "template": xxhash64("shape")})
        .withColumn("is_literal", explode(keyings))
        .withColumn("key", when(col("is_literal"), literal).otherwise(template))
        .drop("literal", "template")
    )


def _is_consistent(slots: Column, first_token: Column, last_start: Column) -> Column:
    """Whether equal values of the item stay equal in a match, and different names different."""

    def is_run_on(slot: Column) -> Column:
        # At either end of a match, a value may have been folded with the text next to it.
        def extends(has: Callable[[Column, Column], Column], padded: str) -> Column:
            def is_core(other: Column) -> Column:
                in_item, in_text = (
                    has(*(format_string(padded, it[side]) for it in (slot, other)))
                    for side in ("item_tokens", "tokens")
                )
                is_same = (slot.item_tokens == other.item_tokens) & (
                    slot.tokens == other.tokens
                )
                return in_item & in_text & ~is_same

            return exists(slots, is_core)

        is_first = slot.starts == first_token
        is_last = slot.starts == last_start
        return (is_first & extends(endswith, " %s")) | (
            is_last & extends(startswith, "%s ")
        )

    def all_differ(values: Column) -> Column:
        return F.size(array_distinct(values)) == F.size(values)

    clear = F.filter(slots, lambda slot: ~is_run_on(slot))
    pairs = array_distinct(
        transform(clear, lambda it: it.dropFields("starts", "item_starts"))
    )
    names = F.filter(pairs, lambda slot: slot.item_shape == NAME)
    return all_differ(pairs.item_tokens) & all_differ(names.tokens)


def _score_matches(joined: DataFrame, min_match_tokens: int) -> DataFrame:
    """Line up the joined windows token by token, and weigh each match."""
    pair = ["doc_id", "print", "item_id", "item_print"]
    match = [*pair, "item_size", "is_folded", "shift"]
    is_verbatim = col("tokens") == col("item_tokens")
    side_by_side = arrays_zip(
        "item_shape", "item_tokens", "tokens", "item_starts", "starts"
    )
    tokens = (
        joined.filter(is_verbatim | (col("shape") == col("item_shape")))
        .withColumns({"shift": col("at") - col("item_at"), "is_verbatim": is_verbatim})
        .select(*match, "is_verbatim", explode(side_by_side).alias("filling"))
        .groupBy(*match, "filling")
        .agg(bool_or("is_verbatim").alias("is_verbatim"))
    )
    filling = col("filling")
    is_slot = _is_placeholder(filling.item_shape)
    covered = F.size(split(filling.item_tokens, " "))
    matches = tokens.groupBy(*match).agg(
        F.min(filling.starts).alias("first_token"),
        F.max(filling.starts).alias("last_start"),
        F.sum(F.size(split(filling.tokens, " "))).alias("n_tokens"),
        F.sum(covered).alias("n_covered"),
        count_if(~is_slot).alias("n_plain"),
        F.sum(when(col("is_verbatim"), covered).otherwise(0)).alias("n_verbatim"),
        count_if(filling.tokens != filling.item_tokens).alias("n_changed_slots"),
        collect_list(when(is_slot, filling)).alias("slots"),
        collect_set(when(~is_slot, filling.starts - filling.item_starts)).alias(
            "offsets"
        ),
    )

    needed = least("item_size", lit(min_match_tokens))
    is_quoted = col("n_verbatim") >= needed
    is_whole = col("n_covered") == col("item_size")
    is_worded = col("n_plain") >= when(is_whole, 1).otherwise(MIN_LITERAL_TOKENS)
    is_leak = is_quoted | _is_consistent(
        col("slots"), col("first_token"), col("last_start")
    )
    found = struct("shift", "first_token", "n_tokens", "n_changed_slots", "is_leak")

    # A folded match competes with the unfolded one at each offset that it passes through.
    offsets = when(col("is_folded"), col("offsets")).otherwise(array("shift"))
    merit = struct(is_quoted, "n_covered", ~col("is_folded"))
    return (
        matches.filter((col("n_covered") >= needed) & (is_quoted | is_worded))
        .withColumn("is_leak", is_leak)
        .withColumns({"merit": merit, "found": found})
        .select(*pair, "merit", "found", explode(offsets).alias("offset"))
        .groupBy(*pair, "offset")
        .agg(F.max(struct("merit", "found")).found.alias("found"))
        .select(*pair, "found.*")
        .distinct()
        .drop("print", "item_print", "shift")
    )
