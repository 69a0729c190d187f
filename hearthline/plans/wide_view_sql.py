"""DuckDB SQL equivalents of the ``wide_view`` plans, with one plain left join per property attribute."""

from hearthline.plans.properties import PROPERTY_ATTRIBUTES
from hearthline.plans.properties_sql import COUNTED_ELEMENTS

_ATTRIBUTE_COLUMNS = ", ".join(
    (
        f"e_{attribute.code}.{source} AS {name}"
        if attribute.value
        else f"(e_{attribute.code}.{source} IS NOT NULL)::INT AS {name}"
    )
    for attribute in PROPERTY_ATTRIBUTES
    for name, source in attribute.sources.items()
)
_ATTRIBUTE_JOINS = "\n".join(
    f"LEFT JOIN (FROM counted WHERE element_code = '{attribute.code}') e_{attribute.code} USING (property_ref)"
    for attribute in PROPERTY_ATTRIBUTES
)

WIDE_VIEW_OF_ALL_TENANCIES = f"""
WITH counted AS ({COUNTED_ELEMENTS})
SELECT i.* RENAME (start_date AS tci_start_date, end_date AS tci_end_date), p.person_ref, hou_refno, relationship,
       p.* EXCLUDE person_ref, a.account_number, account_start_date,
       (EXISTS (FROM hb_history b WHERE b.account_number = a.account_number))::INT AS had_hb,
       tenure, status AS tcy_status, t.start_date AS tcy_start_date, ended_date AS tcy_ended_date,
       actual_end_date AS tcy_actual_end_date, h.property_ref, h.start_date AS holding_start_date,
       h.end_date AS holding_end_date, h.account_number AS tcy_account_number_check, address_refno, postcode,
       {_ATTRIBUTE_COLUMNS}
FROM tenancy_instances i
JOIN household_persons USING (household_ref)
JOIN parties p USING (person_ref)
JOIN revenue_accounts a USING (tenancy_ref)
LEFT JOIN tenancies t USING (tenancy_ref)
LEFT JOIN tenancy_holdings h USING (tenancy_ref)
LEFT JOIN property_addresses USING (property_ref)
{_ATTRIBUTE_JOINS}
WHERE main_tenant_ind = 'Y' AND account_type = 'REN'
"""

WIDE_VIEW = f"SELECT * FROM ({WIDE_VIEW_OF_ALL_TENANCIES}) WHERE tenancy_ref NOT IN (13410, 33535, 4918, 3550)"

WIDE_VIEW_ROW_COUNTS = f"""
SELECT tenancy_ref, count(*) AS n_rows, (tenancy_ref IN (13410, 33535, 4918, 3550))::INT AS excluded
FROM ({WIDE_VIEW_OF_ALL_TENANCIES}) GROUP BY tenancy_ref
"""
