"""Retrieval-augmented prompts: retrieved texts joined in rank order into a fixed template."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INDENT = "\n" + " " * 8
# The context / question / instruction template; {context} and {question} are filled in.
PROMPT_TEMPLATE = (_INDENT + "Context: {context}" + _INDENT + _INDENT + "Question: {question}" + _INDENT + _INDENT
                   + "Based on the context, provide a detailed and accurate response:" + _INDENT)


def fill_template(context: Column, question: Column) -> Column:
    """The prompt for one question and its context (a NULL text counts as empty)."""
    head, rest = PROMPT_TEMPLATE.split("{context}")
    middle, tail = rest.split("{question}")
    return F.concat(F.lit(head), F.coalesce(context, F.lit("")), F.lit(middle), F.coalesce(question, F.lit("")),
                    F.lit(tail))


def build_prompts(questions: DataFrame, hits: DataFrame, key: str = "item_id") -> DataFrame:
    """``(key, question, context, prompt)`` per question from hits ``(key, rank, text)``.

    A question's hits are few (the retrieval depth), so they are collected per
    question and sorted by rank.  A question without hits has an empty context.
    """
    ordered = (hits.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("rank", "text"))).alias("_h"))
               .select(key, F.array_join(F.transform("_h", lambda h: F.coalesce(h.text, F.lit(""))), " ").alias("context")))
    joined = questions.join(ordered, key, "left").withColumn("context", F.coalesce("context", F.lit("")))
    return joined.select(key, "question", "context", fill_template(F.col("context"), F.col("question")).alias("prompt"))
