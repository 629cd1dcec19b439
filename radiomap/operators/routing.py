"""Topic routing: forward each message to every topic its source topic maps to.

Rules are ``source>>>target`` texts.  Matching is by exact topic: case and
blanks matter and MQTT wildcards are plain characters, so a wildcard rule
forwards nothing.  Routing is an inner equi-join of the messages with the
rule table; a repeated rule repeats the message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiomap.functions.values import utf8_text

SEPARATOR = ">>>"
# Each rule is copied to this many parts, so that a busy topic is spread over as many tasks if the join shuffles.
SALTS = 16


def parse_rules(rules: DataFrame, text: str = "rule") -> DataFrame:
    """Split rule text into ``source_topic`` and ``target_topic``, untrimmed.

    The source is the text before the first ``>>>``; the target is the text
    after it, up to any next ``>>>``.  Rows without ``>>>`` or with an empty
    target have a NULL target.
    """
    t = F.col(text)
    has_sep = F.instr(t, SEPARATOR) > 0
    rest = F.substring(t, F.instr(t, SEPARATOR) + len(SEPARATOR), F.length(t) + 1)
    target = F.substring_index(rest, SEPARATOR, 1)
    return rules.withColumns(
        {
            "source_topic": F.when(has_sep, F.substring_index(t, SEPARATOR, 1)),
            "target_topic": F.when(has_sep & (target != ""), target),
        }
    )


def rules_from_text(spark, text: str) -> DataFrame:
    """A rule table from ``a>>>b;a>>>c`` text, numbered from 1 in order."""
    items = text.split(";")
    return spark.createDataFrame([(i + 1, r) for i, r in enumerate(items)], "rule_no int, rule string")


def checked_rules(rules: DataFrame) -> DataFrame:
    """The parsed rule table; raises before any routing if a rule is malformed."""
    parsed = parse_rules(rules).select("rule_no", "source_topic", "target_topic")
    bad = parsed.where(F.col("target_topic").isNull()).select("rule_no").limit(5).collect()
    if bad:
        raise ValueError(
            "malformed routing rule(s) " + ", ".join(str(r[0]) for r in bad)
            + f": each rule must read 'source{SEPARATOR}target' with a non-empty target"
        )
    return parsed


def route(messages: DataFrame, rules: DataFrame, topic: str = "topic", payload: str = "payload") -> DataFrame:
    """One row per (message, matching rule): ``topic`` is the target, ``key`` NULL.

    ``rules`` is a checked rule table.  The messages of a topic are dealt into
    :data:`SALTS` parts, and every part meets a copy of the topic's rules.
    """
    side = rules.withColumn("rule_part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = messages.withColumn("message_part", F.pmod(F.xxhash64(*messages.columns), F.lit(SALTS)).cast("int"))
    joined = dealt.join(side, (dealt[topic] == side["source_topic"]) & (F.col("message_part") == F.col("rule_part")))
    value = utf8_text(F.col(payload)) if dict(messages.dtypes)[payload] == "binary" else F.col(payload)
    return joined.select(
        *[c for c in messages.columns if c not in (topic, payload)],
        "rule_no",
        F.col("target_topic").alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
    )
