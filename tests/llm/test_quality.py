"""Check quality metrics against a Python reference, each rule against a failing text, and cascade ordering."""

import re
from collections import Counter

from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    raise_error,
    repeat,
    sha2,
    when,
)

from stationlake.llm import queries
from stationlake.llm.cascade import (
    RuleEstimate,
    drop_low_quality,
    first_rejection,
    apply_quality_rules,
    order_rules,
    plan_cascade,
)
from stationlake.llm.quality_rules import (
    ABUSIVE_RULE,
    DEFAULT_RULES,
    Rule,
    apply_to_text,
)
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    count_row_occurrences,
    documents,
    generate_text,
)

CLEAN_TEXT = generate_text(1, 120)
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT.replace('\n', ' ')}",
    "odd_word_length": CLEAN_TEXT.replace(" ", "abcdefghij "),
    "symbols": CLEAN_TEXT.replace(" ", "# ", 13),
    "words_without_letters": CLEAN_TEXT
    + "".join(f" {number}" for number in range(1000, 1031)),
    "duplicate_lines": generate_text(1, 600) + "\nmenu" * 60,
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "•" + CLEAN_TEXT.replace("\n", "\n •"),
    "teasers": CLEAN_TEXT.replace("\n", "... \n", 4),
    "placeholder": f"Lorem ipsum {CLEAN_TEXT}",
    "broken_encoding": CLEAN_TEXT.replace("é", "�"),
    "abusive": f"{CLEAN_TEXT} you Stupid clown",
}


def test_base_metrics_match_reference_without_python_udfs_or_shuffles(
    spark, corpus, capsys
):
    verdicts_df = queries.quality_verdicts(spark, corpus.folder)
    rows = verdicts_df.collect()
    assert Counter(row[:7] for row in rows) == Counter(
        (n, *brute_force.compute_base_metrics(t)) for n, t in corpus.documents
    )
    assert not any(row.kept and row.base_failed for row in rows)
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_verdicts_agree_with_labels(spark, data_dir):
    labels_df = queries.read_corpus_table(spark, data_dir("sf0.01"), "labels")
    rows = (
        queries.quality_verdicts(spark, data_dir("sf0.01"))
        .where("n_words >= 50")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.99 * len(rows)
    assert sum(row.abusive == bool(row.toxic) for row in rows) >= 0.95 * len(rows)


def test_abusive_rule_has_high_english_recall_and_no_false_positives(spark, data_dir):
    labels_df, docs_df = (
        queries.read_corpus_table(spark, data_dir("sf0.1"), name)
        for name in ("labels", "documents")
    )
    flagged_df = docs_df.join(labels_df, "doc_id").withColumn(
        "abusive", apply_to_text(col("text"), ABUSIVE_RULE.rejects)
    )
    counts = count_row_occurrences(flagged_df, "lang", "toxic", "abusive")
    true_positives = counts["en", 1, True]
    false_negatives = counts["en", 1, False]
    assert true_positives / (true_positives + false_negatives) >= 0.9
    assert not any(abusive and not toxic for _, toxic, abusive in counts)


def test_each_rule_rejects_only_its_failing_text(spark):
    def failed_rule_names(text):
        return concat_ws(
            ",",
            *(
                when(rule.rejects(text), rule.name)
                for rule in (*DEFAULT_RULES, ABUSIVE_RULE)
            ),
        )

    cases_df = make_df(
        spark,
        "name string, text string",
        [*FAILING_TEXT_BY_RULE.items(), ("", CLEAN_TEXT), ("", generate_text(1, 50))],
    )
    for expected, actual in cases_df.select(
        "name", apply_to_text(col("text"), failed_rule_names)
    ).collect():
        assert actual == expected


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cheap, overlapping, expensive, no_op = (Rule(name, None) for name in "abcd")
    estimates = [
        RuleEstimate(no_op, 1, frozenset()),
        RuleEstimate(expensive, 10, frozenset(range(50, 90))),
        RuleEstimate(overlapping, 2, frozenset(range(31))),
        RuleEstimate(cheap, 1, frozenset(range(30))),
    ]
    assert order_rules(estimates) == [cheap, expensive, overlapping, no_op]


def test_equally_selective_rules_are_ordered_by_measured_cost(spark):
    slow = Rule("slow", lambda text: length(sha2(repeat(text.raw, 8000), 512)) > 0)
    fast = Rule("fast", lambda text: length(text.raw) > 0)
    assert plan_cascade(documents(spark, [(1, CLEAN_TEXT)] * 80), [slow, fast]) == [
        fast,
        slow,
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule("trap", lambda text: raise_error(text.raw).isNull())
    rules = [Rule("first", lambda text: length(text.raw) > 0), raising_rule]
    rejected_by = apply_to_text(col("text"), lambda text: first_rejection(rules, text))
    assert count_row_occurrences(documents(spark, [(1, "a")]).select(rejected_by)) == {
        ("first",): 1
    }


def test_filters_rows_independently_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (1, "short"), (None, CLEAN_TEXT), (2, None)],
    )
    assert count_row_occurrences(drop_low_quality(docs_df)) == Counter(
        (doc_id, CLEAN_TEXT, *CONFLICTING_COLUMNS) for doc_id in (1, 1, None)
    )
    assert count_row_occurrences(
        apply_quality_rules(docs_df, DEFAULT_RULES[:1]), "rejected_by"
    ) == {(None,): 3, ("too_short",): 2}
