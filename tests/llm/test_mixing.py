"""Test that fitted sampling rates give each domain its target share of tokens."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from latewatch.llm.domains import DomainClassifier
from latewatch.llm.mixing import Mixture
from latewatch.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS

DOMAINS = ("code", "law", "news")
WEIGHTS = {"code": 2, "law": 1, "news": 1}
MEMBERSHIP_SCHEMA = "doc_id long, tokens long, posterior array<double>"
VOCABULARIES = {domain: [f"{domain}{i}" for i in range(30)] for domain in DOMAINS}


def generate_domain_text(rng, *domains):
    return " ".join(
        word for domain in domains for word in rng.choices(VOCABULARIES[domain], k=40)
    )


@pytest.fixture(scope="module")
def classifier(docs_of):
    rng = Random(1)
    rows = [(1, generate_domain_text(rng, domain), domain) for domain in DOMAINS * 30]
    rows += [
        (None, None, "law"),
        (2, "code1", None),
        (3, "code1", "unasked"),
        (4, " ", "wordless"),
    ]
    return DomainClassifier.fit(
        docs_of(rows, "domain string"), [*DOMAINS, "wordless", "unseen"]
    )


@pytest.fixture(scope="module")
def soft_members(spark):
    rng = np.random.default_rng(2)
    token_counts = rng.integers(1, 900, 2000)
    posteriors = rng.dirichlet([0.15, 0.3, 0.8], 2000)
    rows = zip(range(2000), token_counts.tolist(), posteriors.tolist(), strict=True)
    return (
        token_counts,
        posteriors,
        create_local_df(spark, rows, MEMBERSHIP_SCHEMA).coalesce(2),
    )


def test_posteriors_reflect_domain_vocabulary(docs_of, classifier):
    rng = Random(3)
    rows = [
        (0, generate_domain_text(rng, "law")),
        (1, generate_domain_text(rng, "code", "news")),
        (2, None),
        (3, "law1"),
        (3, "law2"),
    ]
    memberships = {
        row.doc_id: row for row in classifier.memberships(docs_of(rows)).collect()
    }
    assert classifier.domains == DOMAINS
    assert [memberships[doc_id].tokens for doc_id in range(4)] == [40, 80, 0, 2]
    assert memberships[0].posterior == pytest.approx([0, 1, 0], abs=0.01)
    assert memberships[1].posterior == pytest.approx([0.5, 0, 0.5], abs=0.25)
    assert memberships[2].posterior == pytest.approx([1 / 3] * 3)


def test_rates_respect_bounds_and_meet_targets(soft_members):
    token_counts, posteriors, memberships_df = soft_members
    mix = Mixture(WEIGHTS, max_rate=3, budget=0.4 * token_counts.sum()).fit_rates(
        memberships_df, DOMAINS
    )
    rates_pdf = mix.rates.orderBy("doc_id").toPandas()
    assert rates_pdf.rate.min() == 0 and rates_pdf.rate.max() <= 3
    assert (rates_pdf.rate * token_counts) @ posteriors == pytest.approx(
        np.array([0.2, 0.1, 0.1]) * token_counts.sum(), rel=1e-3
    )
    assert mix.expected == pytest.approx(mix.targets, rel=1e-3)
    assert ((rates_pdf.copies - rates_pdf.rate).abs() < 1).all()
    assert (rates_pdf.copies * token_counts) @ posteriors == pytest.approx(
        list(mix.targets.values()), rel=0.1
    )


def test_infeasible_targets_use_closest_rates_and_log_warning(spark, caplog):
    memberships_df = create_local_df(
        spark, [(1, 10, [1.0, 0.0]), (2, 990, [0.0, 1.0])], MEMBERSHIP_SCHEMA
    )
    mix = Mixture({"rare": 1, "common": 1}, max_rate=4, budget=1000).fit_rates(
        memberships_df, ["rare", "common"]
    )
    assert mix.expected == pytest.approx({"rare": 40, "common": 500}, rel=1e-3)
    assert "misses its targets" in caplog.text


def test_apply_replicates_full_rows_by_copy_count(docs_of, classifier):
    rng = Random(4)
    texts = [
        generate_domain_text(rng, domain)
        for domain in ("code", "law", *["news"] * 5) * 9
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS[:6], *texts]))
    rows += [(None, generate_domain_text(rng, "code")), rows[-1]]
    docs_df = docs_of(rows)
    mix = Mixture(WEIGHTS | {"unseen": 5}).fit(docs_df, classifier)
    shares = [
        token_count / sum(mix.expected.values())
        for token_count in mix.expected.values()
    ]
    assert shares == pytest.approx([0.5, 0.25, 0.25], abs=1e-3)
    copy_counts = dict(mix.rates.select("doc_id", "copies").collect())
    assert copy_counts[None] > 1 and Counter(copy_counts.values())[0] > 10
    assert_same_rows(
        mix.apply(docs_df),
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in rows
            for _ in range(copy_counts[row[0]])
        ],
    )


def test_untrained_classifier_keeps_all_rows_and_empty_input_has_no_rates(
    docs_of, classifier
):
    docs_df = docs_of(enumerate(EDGE_CASE_TEXTS))
    untrained = DomainClassifier.fit(docs_of([], "domain string"), DOMAINS)
    assert_same_rows(Mixture(WEIGHTS).fit(docs_df, untrained).apply(docs_df), docs_df)
    assert Mixture(WEIGHTS).fit(docs_of([]), classifier).rates.isEmpty()
