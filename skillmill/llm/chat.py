"""Format conversations with any chat template and infer turn spans from the rendered output.

The template is treated as a black box that maps messages to text. It is applied to successively
longer prefixes of a conversation, and the text appended at each step is the new turn's span. If an
output does not start with the previous output, the template rewrites history.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_type

from skillmill.llm.chat_template import Message, instruction_template
from skillmill.operators.ordering import RunningAggregate, split_running_aggregates
from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Template = Callable[[Sequence[Message]], str]
Span = tuple[int, int]

PAGE_TURNS = 32

_CONTEXT_TURNS = 2
_BATCH_PAGES = 64
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_TURN_TYPE = pa.struct(
    {"role": pa.string(), "span": _SPAN_TYPE, "text_span": _SPAN_TYPE}
)
_PAGE_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "turns": pa.list_(_TURN_TYPE),
        "loss_mask": pa.list_(_SPAN_TYPE),
        "rewrites_history": pa.bool_(),
    }
)


def format_conversations(
    turns_df: DataFrame,
    template: Template = instruction_template,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_page: int = PAGE_TURNS,
) -> DataFrame:
    """Render each conversation's (conv_id, turn, role, text) rows into zero-indexed pages.

    A page has up to ``turns_per_page`` turns. A template may depend on any earlier turn, so it
    receives the full history: each conversation must fit in one task, and rendering time is
    quadratic in its length. Only ``instruction_template`` is known to render turns independently.
    Its pages are rendered separately, with the two preceding turns as context, so no task holds an
    entire long conversation. For an append-only template, concatenating the pages gives the full
    rendering. Each output row has ``conv_id``, ``page``, ``n_turns`` and:

    * ``formatted``: the rendered text. Spans are (start, end) code point offsets into it;
    * ``turns``: the ``role``, ``span`` and ``text_span`` of each turn. ``text_span`` is null if the
      template omits the text;
    * ``loss_mask``: the text spans of the ``trained_roles``;
    * ``rewrites_history``: whether a turn on this page changed previously rendered output. If so,
      every ``span`` is null and text spans refer to the output as of the page's last turn.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Text is never truncated. Empty input yields no pages. Other columns are ignored.

    Texts are shuffled once, unless their conversation is too long to sort in a single task.
    """
    if turns_per_page < _CONTEXT_TURNS:
        raise ValueError(f"a page must hold at least {_CONTEXT_TURNS} turns")
    df = turns_df.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    if template is not instruction_template:
        return _render_with_full_history(df, template, trained_roles, turns_per_page)
    split_dfs = split_running_aggregates(
        df, ["conv_id"], df.columns[1:], place=RunningAggregate(F.sum, lit(1))
    )
    pages_df = reduce(
        DataFrame.union,
        (_paginate_turns(split_df, turns_per_page) for split_df in split_dfs),
    )

    def render_batch(pages: pa.Array) -> pa.Array:
        rendered = [
            _render_page(page.as_py(), template, trained_roles) for page in pages
        ]
        return pa.array(rendered, _PAGE_TYPE)

    rendered = arrow_udf(render_batch, from_arrow_type(_PAGE_TYPE))("messages").alias(
        "rendered"
    )
    return pages_df.select("*", rendered).select(
        "conv_id", "page", "n_turns", "rendered.*"
    )


def _render_with_full_history(
    df: DataFrame,
    template: Template,
    trained_roles: Collection[str],
    turns_per_page: int,
) -> DataFrame:
    """Render each conversation in a single task, using all earlier turns as each page's context."""
    id_type = to_arrow_type(df.schema["conv_id"].dataType)
    key_fields = {"conv_id": id_type, "page": pa.int64(), "n_turns": pa.int64()}
    schema = pa.schema([*key_fields.items(), *_PAGE_TYPE])

    def iter_pages(turns: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(turns, itemgetter("conv_id")):
            history = []
            while page_rows := [
                row | {"is_context": False}
                for row in islice(conversation, turns_per_page)
            ]:
                page = _render_page(history + page_rows, template, trained_roles)
                yield conv_id, len(history) // turns_per_page, len(page_rows), *page
                history += [row | {"is_context": True} for row in page_rows]

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = iter_pages(chain.from_iterable(batch.to_pylist() for batch in batches))
        while page_batch := list(islice(pages, _BATCH_PAGES)):
            yield pa.record_batch(list(map(list, zip(*page_batch))), schema)

    sorted_df = df.repartition("conv_id").sortWithinPartitions(*df.columns)
    return sorted_df.select("conv_id", "role", "text").mapInArrow(
        render_partition, from_arrow_schema(schema)
    )


def _paginate_turns(df: DataFrame, turns_per_page: int) -> DataFrame:
    """Group turns into pages by ``place``, including each page's context turns in ``messages``."""
    position = zeroifnull("place").alias("place")
    turn_page, context_page = (
        floor((position + n) / turns_per_page) for n in (0, _CONTEXT_TURNS)
    )
    exploded_df = df.withColumn("page", explode(sequence(turn_page, context_page)))
    message = struct(
        position, (turn_page < exploded_df.page).alias("is_context"), "role", "text"
    )
    pages_df = exploded_df.groupBy("conv_id", "page").agg(
        sort_array(collect_list(message)).alias("messages"),
        count_if(turn_page == exploded_df.page).alias("n_turns"),
    )
    return pages_df.where("n_turns > 0")


def _render_page(
    rows: list[dict], template: Template, trained_roles: Collection[str]
) -> tuple:
    messages = [(row["role"], row["text"]) for row in rows]
    turn_range = range(sum(row["is_context"] for row in rows), len(rows))
    output = context_output = (
        template(messages[: turn_range.start]) if turn_range.start else ""
    )
    spans, text_spans, rewrites_history = [], [], False
    for turn in turn_range:
        prefix = messages[: turn + 1]
        prev_output, output = output, template(prefix)
        rewrites_history |= not output.startswith(prev_output)
        spans.append((len(prev_output), len(output)))
        text_spans.append(_find_text_span(template, prefix, turn, output))

    page_offset = len(context_output)
    if rewrites_history:
        spans = [None] * len(turn_range)
        text_spans = [
            _find_text_span(template, messages, turn, output) for turn in turn_range
        ]
        # Start the page after the most recent context text that is rendered before the page's texts.
        first_start = min((span[0] for span in text_spans if span), default=len(output))
        context_spans = (
            _find_text_span(template, messages, turn, output)
            for turn in range(turn_range.start)[::-1]
        )
        page_offset = next(
            (span[1] for span in context_spans if span and span[1] <= first_start), 0
        )

    def to_page_span(span: Span | None) -> Span | None:
        return span and (max(span[0] - page_offset, 0), max(span[1] - page_offset, 0))

    roles = [role for role, _ in messages[turn_range.start :]]
    turns = list(zip(roles, map(to_page_span, spans), map(to_page_span, text_spans)))
    loss_mask = [span for role, _, span in turns if span and role in trained_roles]
    return output[page_offset:], turns, loss_mask, rewrites_history


def _find_text_span(
    template: Template, messages: list[Message], turn: int, output: str
) -> Span | None:
    """Locate a turn's text in ``output`` by re-rendering with a sentinel in its place."""
    sentinel = "\ue000\ue001"
    while sentinel in output:
        sentinel += "\ue001" * len(sentinel)
    substituted = [
        *messages[:turn],
        (messages[turn][0], sentinel),
        *messages[turn + 1 :],
    ]
    prefix, found, suffix = template(substituted).partition(sentinel)
    start = len(prefix)
    end = len(output) - len(suffix)
    is_match = (
        found and start <= end and output.startswith(prefix) and output.endswith(suffix)
    )
    return (start, end) if is_match else None
