from claimsift.features.matrix import context_features
from claimsift.features.tallies import Tallies
from tests.support import collect_by_id, get_shuffle_columns


def test_amounts_are_aggregated_only_by_specialty(few_claims):
    aggregates = Tallies.of(few_claims)
    assert (
        collect_by_id(aggregates.by("specialty"), "claim_amount", key="specialty")["X"]
        == (100 + 200 + 50) / 3
    )
    state_counts = (
        aggregates.by("provider_id", "state").filter("provider_id = 'A'").collect()
    )
    assert sorted(state_counts) == [("A", "CA", 3, None), ("A", "TX", 1, None)]


def test_counts_codes_and_referrers_without_extra_shuffle(claims):
    (provider_lookup,) = (
        lookup
        for lookup in context_features(claims).lookups
        if list(lookup.keys) == ["provider_id"]
    )
    shuffled_cols = {
        name
        for columns in get_shuffle_columns(provider_lookup.table)
        for name in columns
    }
    assert "provider_id" in shuffled_cols and not shuffled_cols & {
        "diagnosis_code",
        "procedure_code",
        "referring_provider",
    }
