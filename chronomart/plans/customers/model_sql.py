"""DuckDB SQL fragments shared by the customer reference queries."""

LOAD_DATE = "DATE '2023-05-05'"
SOURCES = "['mdmp', 'wayn', 'rtll', 'rtls', 'cftb']"
PHONE_TYPES = "['notificphone', 'atmphone', 'mobilepersonalphone', 'mobileworknumber', 'homephone']"

IS_PHONE = f"(contact_desc IS NOT NULL AND list_contains({PHONE_TYPES}, lower(contact_type_cd)))"
IS_CURRENT = f"({LOAD_DATE} BETWEEN effective_from_date AND effective_to_date)"
SOURCE_CODE = f"if(list_contains({SOURCES}, lower(src_cd)), lower(src_cd), 'other')"

# Temporal join of party versions to party type versions, with the intersection of their effective periods.
TYPED_PARTIES = """(
    SELECT p.*, counterparty_type_desc, greatest(p.effective_from_date, t.effective_from_date) AS from_date,
           least(p.effective_to_date, t.effective_to_date) AS to_date
    FROM (FROM counterparty WHERE effective_from_date <= effective_to_date) p
    JOIN (FROM dict_counterparty_type_cd WHERE effective_from_date <= effective_to_date) t
         USING (counterparty_type_cd)
    WHERE from_date <= to_date)"""

INDIVIDUAL_PERIODS = f"(FROM {TYPED_PARTIES} WHERE src_cd = 'MDMP' AND counterparty_type_desc = 'физическое лицо')"


def individuals(as_of_date: str = LOAD_DATE) -> str:
    """Return a subquery of individuals' keys on `as_of_date`, one row per matching party and type version pair."""
    return f"""(SELECT counterparty_rk AS mdm_customer_rk FROM {INDIVIDUAL_PERIODS}
                WHERE {as_of_date} BETWEEN from_date AND to_date AND counterparty_rk IS NOT NULL)"""


def resolve_customers_sql(contacts: str = "counterparty_contact") -> str:
    """Return a subquery that left joins contacts to master links to add the customer key, one row per link."""
    return f"""(
        SELECT coalesce(master, c.counterparty_rk) AS mdm_customer_rk, party IS NOT NULL AS is_linked, c.*
        FROM {contacts} c
        LEFT JOIN (FROM counterparty_x_uniq_counterparty WHERE src_cd = 'MDMP') links(party, master)
               ON party = c.counterparty_rk)"""


def build_ranks_sql(
    code: str = "lower", unlisted: int = 9, quality: str = "lower"
) -> str:
    """Return a SQL list expression of the five contact ranks. Lower is better."""
    return f"""[
        if(trust_system_flg, 0, 1), if(contains({quality}(contact_quality_code), 'good'), 0, 1),
        coalesce(list_position({SOURCES}, {code}(src_cd)), {unlisted}),
        coalesce(list_position({PHONE_TYPES}, {code}(contact_type_cd)), {unlisted}),
        coalesce(DATE '9999-12-31' - effective_from_date, 99999999)]"""


CUSTOMER_CONTACTS = (
    f"(FROM {resolve_customers_sql()} WHERE mdm_customer_rk IS NOT NULL)"
)
