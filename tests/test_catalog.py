import pytest

from shelfwise.plans import catalog as P
from tests.conftest import sf
from tests.helpers import assert_matches_sql

CASES = [
    (P.live_rows, P.LIVE_ROWS_SQL), (P.lookup, P.LOOKUP_SQL), (P.filter_by, P.FILTER_BY_SQL),
    (P.search_like, P.SEARCH_LIKE_SQL), (P.search_fulltext, P.SEARCH_FULLTEXT_SQL),
    (P.book_availability, P.BOOK_AVAILABILITY_SQL), (P.valid_tokens, P.VALID_TOKENS_SQL),
    (P.screen_commands, P.SCREEN_COMMANDS_SQL), (P.orphan_rows, P.ORPHAN_ROWS_SQL),
    (P.page_meta, P.PAGE_META_SQL), (P.paginate, P.PAGINATE_SQL),
    (P.list_books, P.LIST_BOOKS_SQL), (P.list_authors, P.LIST_AUTHORS_SQL),
    (P.list_categories, P.LIST_CATEGORIES_SQL), (P.list_members, P.LIST_MEMBERS_SQL),
    (P.list_loans, P.LIST_LOANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_job_matches_sql(spark, job, sql, scale):
    folder = sf(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_visible_loans_per_viewer(spark):
    import pyarrow.parquet as pq
    from shelfwise.operators.lookups import visible_loans
    from shelfwise.sources.tables import load
    folder = sf("sf0.01")
    members = pq.read_table(f"{folder}/members.parquet").to_pylist()
    loans = pq.read_table(f"{folder}/loans.parquet").to_pylist()
    m_df, l_df = load(spark, folder, "members"), load(spark, folder, "loans")
    live = [m for m in members if m["deleted_at"] is None and m["active"]]
    staff = next(m for m in live if m["role"] in ("admin", "librarian"))
    member = next(m for m in live if m["role"] == "member" and any(l["member_id"] == m["id"] for l in loans))
    gone = next((m for m in members if m["deleted_at"] is not None), None)
    assert visible_loans(l_df, m_df, staff["uuid"].upper()).count() == len(loans)
    mine = {r.id for r in visible_loans(l_df, m_df, member["uuid"]).collect()}
    assert mine == {l["id"] for l in loans if l["member_id"] == member["id"]}
    if gone is not None:
        assert visible_loans(l_df, m_df, gone["uuid"]).count() == 0
    assert visible_loans(l_df, m_df, "not-a-member").count() == 0


def test_accounts_found_as_the_store_compares_emails(spark):
    import datetime as dt
    from shelfwise.operators.lookups import find_members
    gone = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # made-up accounts: two share an address once case is ignored, one starts with a blank
    members = spark.createDataFrame(
        [(1, "Ada@x.example", True, None), (2, "ada@x.example ", False, None), (3, " bo@x.example", True, None),
         (4, "cy@x.example", True, gone)], "id long, email string, active boolean, deleted_at timestamp")
    tokens = spark.createDataFrame([(1,), (1,), (4,), (9,)], "member_id long")
    found = find_members(members, tokens).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("email", "ada@x.example", 1, True), ("email", "ada@x.example", 2, False), ("email", "bo@x.example", None, None),
        ("email", "cy@x.example", None, None), ("id", "1", 1, True), ("id", "4", None, None), ("id", "9", None, None)],
        key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loans_of_the_busiest_member_match_sql(spark, scale):
    from shelfwise.plans import catalog
    assert_matches_sql(catalog.visible_loans_for(spark, sf(scale)), sf(scale), catalog.VISIBLE_LOANS_FOR_SQL)
