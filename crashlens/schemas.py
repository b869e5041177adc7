"""Table layouts of the crash-records extract.

Every attribute arrives as text; only the identifiers are 64-bit integers.
The column orders below are the order in which the extract delivers them and
the order every detail result keeps.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Logical table name -> file (or folder) name of the delivered extract.
TABLE_FILES = {
    "units": "crash_units",
    "persons": "crash_persons",
    "charges": "crash_charges",
    "damages": "crash_damages",
    "endorsements": "crash_endorsements",
    "restrictions": "crash_restrictions",
}

ARCHIVES_FILE = "extract_archives"

# Persons and units of the injury study, in that order.
STUDY_FILES = ("study_persons", "study_units")

# Units: one row per vehicle or other unit of a crash (37 columns).
UNIT_COLUMNS = [
    "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_HNR_FL",
    "VEH_LIC_STATE_ID", "VIN", "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_MAKE_ID",
    "VEH_MOD_ID", "VEH_BODY_STYL_ID", "EMER_RESPNDR_FL", "OWNR_ZIP",
    "FIN_RESP_PROOF_ID", "FIN_RESP_TYPE_ID", "VEH_DMAG_AREA_1_ID",
    "VEH_DMAG_SCL_1_ID", "FORCE_DIR_1_ID", "VEH_DMAG_AREA_2_ID",
    "VEH_DMAG_SCL_2_ID", "FORCE_DIR_2_ID", "VEH_INVENTORIED_FL",
    "VEH_TRANSP_NAME", "VEH_TRANSP_DEST", "CONTRIB_FACTR_1_ID",
    "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID", "VEH_TRVL_DIR_ID",
    "FIRST_HARM_EVT_INV_ID", "INCAP_INJRY_CNT", "NONINCAP_INJRY_CNT",
    "POSS_INJRY_CNT", "NON_INJRY_CNT", "UNKN_INJRY_CNT", "TOT_INJRY_CNT",
    "DEATH_CNT",
]

# Primary persons: one row per driver, pedestrian or cyclist of a unit (32 columns).
PERSON_COLUMNS = [
    "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_OCCPNT_POS_ID",
    "PRSN_INJRY_SEV_ID", "PRSN_AGE", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID",
    "PRSN_EJCT_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID",
    "PRSN_SOL_FL", "PRSN_ALC_SPEC_TYPE_ID", "PRSN_ALC_RSLT_ID",
    "PRSN_BAC_TEST_RSLT", "PRSN_DRG_SPEC_TYPE_ID", "PRSN_DRG_RSLT_ID",
    "DRVR_DRG_CAT_1_ID", "PRSN_DEATH_TIME", "INCAP_INJRY_CNT",
    "NONINCAP_INJRY_CNT", "POSS_INJRY_CNT", "NON_INJRY_CNT", "UNKN_INJRY_CNT",
    "TOT_INJRY_CNT", "DEATH_CNT", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID",
    "DRVR_LIC_CLS_ID", "DRVR_ZIP",
]

CHARGE_COLUMNS = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR"]
DAMAGE_COLUMNS = ["CRASH_ID", "DAMAGED_PROPERTY"]
ENDORSEMENT_COLUMNS = ["CRASH_ID", "UNIT_NBR", "DRVR_LIC_ENDORS_ID"]
RESTRICTION_COLUMNS = ["CRASH_ID", "UNIT_NBR", "DRVR_LIC_RESTRIC_ID"]

ID_COLUMNS = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")

TABLE_COLUMNS = {
    "units": UNIT_COLUMNS,
    "persons": PERSON_COLUMNS,
    "charges": CHARGE_COLUMNS,
    "damages": DAMAGE_COLUMNS,
    "endorsements": ENDORSEMENT_COLUMNS,
    "restrictions": RESTRICTION_COLUMNS,
}

# Natural grain of each table; none of them is declared or enforced upstream.
GRAIN_KEYS = {
    "units": ["CRASH_ID", "UNIT_NBR"],
    "persons": ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"],
    "charges": ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"],
    "endorsements": ["CRASH_ID", "UNIT_NBR"],
    "restrictions": ["CRASH_ID", "UNIT_NBR"],
}

# Columns ending in _CNT hold counters as text in the raw layer.
UNIT_COUNTER_COLUMNS = [c for c in UNIT_COLUMNS if c.endswith("_CNT")]

# Archive members as the extract names them.
UNITS_MEMBER = "Data/Units_use.csv"
PERSONS_MEMBER = "Data/Primary_Person_use.csv"
CHARGES_MEMBER = "Data/Charges_use.csv"

# Columns of the person member inside the zipped extracts.
ARCHIVE_PERSON_COLUMNS = [
    "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_GNDR_ID", "DEATH_CNT",
    "DRVR_LIC_STATE_ID", "DRVR_ZIP",
]


def text_schema(columns: list[str]) -> T.StructType:
    """Raw layout: identifiers as bigint, everything else as text."""
    return T.StructType([
        T.StructField(c, T.LongType() if c in ID_COLUMNS else T.StringType(), True)
        for c in columns
    ])


UNIT_SCHEMA = text_schema(UNIT_COLUMNS)
PERSON_SCHEMA = text_schema(PERSON_COLUMNS)

CLEAN_UNIT_SCHEMA = T.StructType([
    T.StructField(f.name, T.LongType() if f.name in UNIT_COUNTER_COLUMNS else f.dataType, True)
    for f in UNIT_SCHEMA.fields
])
