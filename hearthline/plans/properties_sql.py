"""DuckDB SQL equivalents of the ``properties`` plans."""

from hearthline.plans.events_sql import EVENT_DAYS

ELEMENT_CODES = """
SELECT unnest(['GDN', 'BED', 'HCAT', 'MAN', 'PBC', 'SHA', 'ATB', 'RTYP', 'FLRB', 'FLRT', 'LPT', 'CH', 'ADAP',
               'EQUI', 'AREA', 'DG', 'PAR']) AS element_code
"""

COUNTED_ELEMENTS = f"""
SELECT * FROM property_elements
WHERE element_code IN ({ELEMENT_CODES})
  AND (element_code IN ('GDN', 'BED', 'HCAT') OR (element_end_date <= DATE '2011-01-01') IS NOT TRUE)
  AND (element_code <> 'ATB' OR attribute_code = 'CUR')
"""

LATEST_ATTRIBUTES = f"""
WITH latest AS (
    SELECT property_ref, element_code AS code, attribute_code AS coded, element_numeric_value AS amount
    FROM ({COUNTED_ELEMENTS})
    QUALIFY row_number() OVER (
        PARTITION BY property_ref, code
        ORDER BY start_date DESC NULLS LAST, element_end_date DESC NULLS FIRST,
                 CASE WHEN code IN ('BED', 'EQUI', 'AREA') THEN amount END DESC NULLS LAST, coded DESC NULLS LAST) = 1)
SELECT property_ref,
       (count(*) FILTER (code = 'GDN'))::INT AS has_garden,
       max(amount) FILTER (code = 'BED') AS n_beds,
       max(coded) FILTER (code = 'HCAT') AS housing_category,
       max(coded) FILTER (code = 'MAN') AS managed_by,
       max(coded) FILTER (code = 'PBC') AS purpose_built,
       max(coded) FILTER (code = 'SHA') AS exclusivity,
       max(coded) FILTER (code = 'ATB') AS atb_pilot,
       max(coded) FILTER (code = 'RTYP') AS rent_regime,
       max(coded) FILTER (code = 'FLRB') AS bottom_floor,
       max(coded) FILTER (code = 'FLRT') AS top_floor,
       max(coded) FILTER (code = 'LPT') AS letting_type,
       max(coded) FILTER (code = 'CH') AS central_heating,
       max(coded) FILTER (code = 'ADAP') AS adapted_prop,
       max(amount) FILTER (code = 'EQUI') AS equity,
       max(amount) FILTER (code = 'AREA') AS area_sqm,
       max(coded) FILTER (code = 'DG') AS window_glazing,
       max(coded) FILTER (code = 'PAR') AS parking
FROM (SELECT DISTINCT property_ref FROM property_elements) LEFT JOIN latest USING (property_ref)
GROUP BY property_ref
"""

PROPERTIES_AT_EVENTS = f"""
WITH homes AS (
    SELECT DISTINCT tenancy_ref, event_date, property_ref
    FROM ({EVENT_DAYS}) JOIN tenancy_holdings USING (tenancy_ref)
    WHERE property_ref IS NOT NULL AND (start_date > event_date OR end_date < event_date) IS NOT TRUE),
in_force AS (
    SELECT h.*, element_code AS code, attribute_code AS coded, element_numeric_value AS amount
    FROM homes h LEFT JOIN property_elements e
      ON e.property_ref = h.property_ref AND (start_date > event_date OR element_end_date < event_date) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY tenancy_ref, event_date, h.property_ref, code
        ORDER BY start_date DESC NULLS LAST, CASE WHEN code = 'BED' THEN amount END DESC NULLS LAST,
                 coded DESC NULLS LAST) = 1)
SELECT tenancy_ref, event_date, property_ref,
       max(amount) FILTER (code = 'BED') AS n_beds, max(coded) FILTER (code = 'HCAT') AS housing_category,
       max(coded) FILTER (code = 'LPT') AS letting_type, max(coded) FILTER (code = 'RTYP') AS rent_regime
FROM in_force GROUP BY ALL
"""
