import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from labelflow.functions.labels import display_name
from labelflow.operators import cleaning, labels
from labelflow.plans import description
from labelflow.plans.dataset import Dataset
from tests.support import to_multiset, final_plan

MESSAGES = '''id,message,original,genre
1,"We need water, please",Nous avons besoin d'eau,direct
2,"Mayor says ""stay inside""",,news
2,"Mayor says ""stay inside""",,news
3,"road closed
near the bridge",,social
4,Is the clinic open?,,direct
5,No labels for this one,,news
'''
CATEGORIES = """id,categories
1,relevant-1;needs_water-1;never_set-0
2,relevant-1;needs_water-0;never_set-0
2,relevant-1;needs_water-0;never_set-0
3,relevant-2;needs_water-0;never_set-0
4,relevant-0;needs_water-0;never_set-0
4,relevant-1;needs_water-0;never_set-0
6,relevant-1;needs_water-1;never_set-0
"""


def test_counts_from_raw_input_match_clean_table(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    assert to_multiset(dataset.tally()) == to_multiset(
        cleaning.tally(dataset.clean().rows)
    )


def test_scan_count_is_independent_of_label_count(spark, sample_dir, odd_dir):
    plans = [
        final_plan(description.label_prevalence(spark, path))
        for path in (sample_dir, odd_dir)
    ]
    assert [plan.count("FileScan") for plan in plans] == [2, 2]


def test_clean_table_filter_is_pushed_down_to_scan(spark, odd_dir):
    plan = final_plan(Dataset(spark, odd_dir).clean().rows.filter("genre = 'direct'"))
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "genre#" in line
    ]
    assert "direct" in scan.partition("DataFilters")[2]


def test_cleaning_is_invariant_to_duplicates_and_row_order(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    duplicated_dfs = [
        dataset.table(name).union(dataset.table(name)).repartition(3)
        for name in ("messages", "categories")
    ]
    assert to_multiset(cleaning.clean(*duplicated_dfs).rows) == to_multiset(
        dataset.clean().rows
    )


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(st.data())
def test_label_packing_round_trip(table, data):
    names = data.draw(
        st.lists(st.text("ab-_.`' é1", min_size=1), min_size=1, max_size=6, unique=True)
    )
    vector_strategy = st.text("0129", min_size=len(names), max_size=len(names))
    vectors = list(enumerate(data.draw(st.lists(vector_strategy, min_size=1))))
    packed_df = table(
        "categories",
        [
            (row_id, ";".join(map("{}-{}".format, names, vector)))
            for row_id, vector in vectors
        ],
    )
    assert labels.discover_labels(packed_df) == names
    wide_df = labels.to_label_columns(labels.with_label_values(packed_df, names), names)
    assert wide_df.columns == ["id", *names]
    assert to_multiset(labels.from_label_columns(wide_df, names)) == to_multiset(
        vectors
    )


@pytest.mark.parametrize(
    "label, shown",
    [("first_aid", "First Aid"), ("first-AID", "First-Aid"), ("h2o_é", "H2O É")],
)
def test_display_names(label, shown):
    assert display_name(label) == shown
