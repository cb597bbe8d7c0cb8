"""Column-level lineage extracted from Spark query plans.

While a job is traced, each input column is tagged with a marker alias that identifies its source. On
write, the analyzed plan is traversed to map each output column back to those aliases. Outside of
:func:`traced`, the tracing hooks are no-ops.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CLEAR, DERIVED = "clear", "derived"
ROWS = "*"

# Expressions that change their input's protection label, and those that take lineage from their first argument only.
_PROTECTION_LABELS = {
    "Sha2": "tokenized",
    "AesEncrypt": "encrypted",
    "AesDecrypt": "decrypted",
}
_FIRST_ARG_PASSTHROUGH_EXPRS = {
    "MinBy",
    "MaxBy",
    "ArrayFilter",
    "WindowExpression",
    "ElementAt",
    "GetArrayItem",
}
_TRACE_PROPERTY = "remitlake.trace"

# A value's lineage is a set of (table.column, protection label) pairs; a struct's is a tuple of field lineages.
ValueLineage = frozenset | tuple

_traces: dict[str, "Trace"] = {}


def _source_lineage(table: str, column: str) -> frozenset:
    return frozenset({(f"{table}.{column}", CLEAR)})


def _flatten_lineage(value: ValueLineage) -> frozenset:
    return (
        frozenset().union(*map(_flatten_lineage, value))
        if isinstance(value, tuple)
        else value
    )


def _merge_lineage(values: Sequence[ValueLineage]) -> ValueLineage:
    values = [value for value in values if _flatten_lineage(value)]
    if values and all(
        isinstance(value, tuple) and len(value) == len(values[0]) for value in values
    ):
        return tuple(map(_merge_lineage, zip(*values)))
    return _flatten_lineage(tuple(values))


def _relabel_lineage(value: ValueLineage, old_label: str, new_label: str) -> frozenset:
    return frozenset(
        (source, new_label if label == old_label else label)
        for source, label in _flatten_lineage(value)
    )


def _build_tree(nodes: Iterator[dict]) -> dict:
    """Rebuild a tree from the pre-order node list that Spark serializes to JSON."""
    node = next(nodes)
    children = [_build_tree(nodes) for _ in range(node["num-children"])]
    return node | {"kind": node["class"].rpartition(".")[2], "below": children}


class Trace:
    """Lineage recorded for one job. ``flows`` maps each written ``table.column`` to its source columns.

    The pseudo-column ``*`` represents row selection, which depends on filters, joins and groupings.
    """

    def __init__(self, on_write: Callable[["Trace"], None] | None = None):
        self.on_write = on_write
        self.flows: dict[str, frozenset] = defaultdict(frozenset)
        self.tables_read: set[str] = set()
        self._marks: list[ValueLineage] = []

    def marked(
        self,
        df: DataFrame,
        values: Sequence[ValueLineage],
        selection_lineage: frozenset,
    ) -> DataFrame:
        markers = [(value, selection_lineage) for value in values]
        # Skip known markers, since a stream produces the same ones in every micro-batch.
        self._marks += [marker for marker in markers if marker not in self._marks]
        return df.toDF(*[f"@{self._marks.index(marker)}" for marker in markers]).toDF(
            *df.columns
        )

    def follow(self, df: DataFrame) -> tuple[list[ValueLineage], frozenset]:
        """Return the lineage of each column of ``df``, and the source columns that affect row selection."""
        lineage_by_id = defaultdict(frozenset)
        selection_inputs = []

        def resolve_expression(node: dict) -> ValueLineage:
            kind, children = node["kind"], node["below"]
            if kind == "Alias" and node["name"].startswith("@"):
                lineage_by_id[node["exprId"]["id"]], selection_lineage = self._marks[
                    int(node["name"][1:])
                ]
                selection_inputs.append(selection_lineage)
            elif kind == "Alias":
                lineage_by_id[node["exprId"]["id"]] = resolve_expression(children[0])
            if kind in ("Alias", "AttributeReference", "NamedLambdaVariable"):
                return lineage_by_id[node["exprId"]["id"]]
            if "plan" in node:
                return _merge_lineage(
                    [
                        lineage_by_id[expr_id]
                        for expr_id in resolve_plan_outputs(
                            _build_tree(iter(node["plan"]))
                        )
                    ]
                )
            if len(children) == 2 and children[1]["kind"] == "LambdaFunction":
                body, element, *_ = children[1]["below"]
                lineage_by_id[element["exprId"]["id"]] = element_lineage = (
                    resolve_expression(children[0])
                )
                return (
                    element_lineage
                    if kind in _FIRST_ARG_PASSTHROUGH_EXPRS
                    else resolve_expression(body)
                )
            inputs = list(map(resolve_expression, children))
            if kind == "CreateNamedStruct":
                return tuple(inputs[1::2])
            if (
                kind == "GetStructField"
                and isinstance(inputs[0], tuple)
                and node["ordinal"] < len(inputs[0])
            ):
                return inputs[0][node["ordinal"]]
            if kind == "CaseWhen":
                branch_lineage = _merge_lineage(inputs[1::2] + inputs[-1:])
                condition_lineage = _relabel_lineage(
                    tuple(inputs[:-1:2]), CLEAR, DERIVED
                )
                return (
                    branch_lineage
                    if isinstance(branch_lineage, tuple)
                    else branch_lineage | condition_lineage
                )
            if kind in _PROTECTION_LABELS:
                return _relabel_lineage(inputs[0], CLEAR, _PROTECTION_LABELS[kind])
            return _merge_lineage(
                inputs[:1] if kind in _FIRST_ARG_PASSTHROUGH_EXPRS else inputs
            )

        def register_expressions(expressions: list[list[dict]]) -> list[int]:
            trees = [_build_tree(iter(nodes)) for nodes in expressions]
            for tree in trees:
                resolve_expression(tree)
            return [tree["exprId"]["id"] for tree in trees]

        def resolve_plan_outputs(plan: dict) -> list[int]:
            child_outputs = list(map(resolve_plan_outputs, plan["below"]))
            input_ids = [expr_id for expr_ids in child_outputs for expr_id in expr_ids]
            for nodes in filter(
                None, [plan.get("condition"), *plan.get("groupingExpressions", [])]
            ):
                selection_inputs.append(resolve_expression(_build_tree(iter(nodes))))
            if plan["kind"] == "Union":
                lineage_by_id.update(
                    {
                        expr_ids[0]: _merge_lineage(
                            [lineage_by_id[expr_id] for expr_id in expr_ids]
                        )
                        for expr_ids in zip(*child_outputs)
                    }
                )
                return child_outputs[0]
            if plan["kind"] == "Generate":
                generator_lineage = resolve_expression(
                    _build_tree(iter(plan["generator"]))
                )
                output_ids = register_expressions(plan["generatorOutput"])
                expands_struct = "Inline" in plan["generator"][0][
                    "class"
                ] and isinstance(generator_lineage, tuple)
                lineage_by_id.update(
                    zip(
                        output_ids,
                        (
                            generator_lineage
                            if expands_struct
                            else [generator_lineage] * len(output_ids)
                        ),
                    )
                )
                return input_ids + output_ids
            if re.search(
                "Semi|Anti|Except|Intersect", f"{plan['kind']} {plan.get('joinType')}"
            ):
                return child_outputs[0]
            output_exprs = (
                plan.get("projectList")
                or plan.get("aggregateExpressions")
                or plan.get("output")
            )
            if not output_exprs:
                return input_ids + register_expressions(
                    plan.get("windowExpressions", [])
                )
            output_ids = register_expressions(output_exprs)
            if plan.get("catalogTable"):
                table = plan["catalogTable"]["identifier"]["table"].removesuffix(
                    "_added"
                )
                lineage_by_id.update(
                    zip(
                        output_ids,
                        (
                            _source_lineage(table, nodes[0]["name"])
                            for nodes in output_exprs
                        ),
                    )
                )
            elif "output" in plan:
                # Opaque operators, such as Python functions, may derive any new column from any input.
                input_lineage = _flatten_lineage(
                    tuple(lineage_by_id[expr_id] for expr_id in input_ids)
                )
                lineage_by_id.update(
                    dict.fromkeys({*output_ids} - {*input_ids}, input_lineage)
                )
            return output_ids

        output_ids = resolve_plan_outputs(
            _build_tree(iter(json.loads(df._jdf.queryExecution().analyzed().toJSON())))
        )
        selection_lineage = frozenset(
            (source, DERIVED) for source, _ in _flatten_lineage(tuple(selection_inputs))
        )
        return [lineage_by_id[expr_id] for expr_id in output_ids], selection_lineage


@contextmanager
def traced(
    spark: SparkSession, on_write: Callable[[Trace], None] | None = None
) -> Iterator[Trace]:
    """Trace reads and writes in the current thread and in any threads and streams that it starts.

    ``on_write`` is called with the trace on each write, in the writing thread.
    """
    trace = Trace(on_write)
    _traces[str(id(trace))] = trace
    spark.sparkContext.setLocalProperty(_TRACE_PROPERTY, str(id(trace)))
    try:
        yield trace
    finally:
        spark.sparkContext.setLocalProperty(_TRACE_PROPERTY, None)
        del _traces[str(id(trace))]


def _get_active_trace(df: DataFrame) -> Trace | None:
    return (
        _traces.get(df.sparkSession.sparkContext.getLocalProperty(_TRACE_PROPERTY))
        if _traces
        else None
    )


def read(table: str, df: DataFrame) -> DataFrame:
    """Record a read from ``table`` and return ``df`` with its columns tagged with that source."""
    if not (trace := _get_active_trace(df)):
        return df
    trace.tables_read.add(table)
    return trace.marked(
        df, [_source_lineage(table, name) for name in df.columns], frozenset()
    )


def record_copy(original_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Return ``copy_df`` tagged with the lineage of ``original_df``, which its own plan no longer shows."""
    trace = _get_active_trace(original_df)
    return trace.marked(copy_df, *trace.follow(original_df)) if trace else copy_df


def record_write(table: str, df: DataFrame) -> None:
    """Record the lineage for a write of ``df`` to ``table``."""
    if trace := _get_active_trace(df):
        column_lineages, selection_lineage = trace.follow(df)
        trace.flows[f"{table}.{ROWS}"] |= selection_lineage
        for field, lineage in zip(df.schema, column_lineages):
            max_exposure = (
                CLEAR
                if re.search("string|binary", field.dataType.simpleString())
                else DERIVED
            )
            trace.flows[f"{table}.{field.name}"] |= _relabel_lineage(
                lineage, CLEAR, max_exposure
            )
        if trace.on_write:
            trace.on_write(trace)
