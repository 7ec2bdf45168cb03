"""Declared schemas of the raw clinical tables.

Types follow the stored tables (64-bit ids, zone-less timestamps). The
non-nullable columns are the ones each table declares as always filled;
ingestion and the constraint check both read them from here.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

_T = {"long": LongType(), "int": IntegerType(), "double": DoubleType(),
      "string": StringType(), "ts": TimestampNTZType(), "date": DateType()}

# (column, type) in stored order, per table.
COLUMNS: dict[str, list[tuple[str, str]]] = {
    "patients": [("row_id", "long"), ("subject_id", "long"), ("gender", "string"),
                 ("dob", "ts"), ("dod", "ts"), ("dod_hosp", "ts"), ("dod_ssn", "ts"),
                 ("expire_flag", "int")],
    "admissions": [("row_id", "long"), ("subject_id", "long"), ("hadm_id", "long"),
                   ("admittime", "ts"), ("dischtime", "ts"), ("deathtime", "ts"),
                   ("admission_type", "string"), ("admission_location", "string"),
                   ("discharge_location", "string"), ("insurance", "string"),
                   ("language", "string"), ("religion", "string"),
                   ("marital_status", "string"), ("ethnicity", "string"),
                   ("edregtime", "ts"), ("edouttime", "ts"), ("diagnosis", "string"),
                   ("hospital_expire_flag", "int"), ("has_chartevents_data", "int")],
    "icustays": [("row_id", "long"), ("subject_id", "long"), ("hadm_id", "long"),
                 ("icustay_id", "long"), ("dbsource", "string"), ("first_careunit", "string"),
                 ("last_careunit", "string"), ("first_wardid", "int"), ("last_wardid", "int"),
                 ("intime", "ts"), ("outtime", "ts"), ("los", "double")],
    "chartevents": [("row_id", "long"), ("subject_id", "long"), ("hadm_id", "long"),
                    ("icustay_id", "long"), ("itemid", "long"), ("charttime", "ts"),
                    ("storetime", "ts"), ("cgid", "long"), ("value", "string"),
                    ("valuenum", "double"), ("valueuom", "string"), ("warning", "int"),
                    ("error", "int"), ("resultstatus", "string"), ("stopped", "string")],
    "labevents": [("row_id", "long"), ("subject_id", "long"), ("hadm_id", "long"),
                  ("itemid", "long"), ("charttime", "ts"), ("value", "string"),
                  ("valuenum", "double"), ("valueuom", "string"), ("flag", "string")],
    "outputevents": [("row_id", "long"), ("subject_id", "long"), ("hadm_id", "long"),
                     ("icustay_id", "long"), ("charttime", "ts"), ("itemid", "long"),
                     ("value", "double"), ("valueuom", "string"), ("storetime", "ts"),
                     ("cgid", "long"), ("stopped", "string"), ("newbottle", "string"),
                     ("iserror", "int")],
    "inputevents_mv": [("row_id", "long"), ("subject_id", "long"), ("hadm_id", "long"),
                       ("icustay_id", "long"), ("starttime", "ts"), ("endtime", "ts"),
                       ("itemid", "long"), ("amount", "double"), ("amountuom", "string"),
                       ("rate", "double"), ("rateuom", "string"), ("storetime", "ts"),
                       ("cgid", "long"), ("orderid", "long"), ("linkorderid", "long"),
                       ("ordercategoryname", "string"),
                       ("secondaryordercategoryname", "string"),
                       ("ordercomponenttypedescription", "string"),
                       ("ordercategorydescription", "string"), ("patientweight", "double"),
                       ("totalamount", "double"), ("totalamountuom", "string"),
                       ("isopenbag", "int"), ("continueinnextdept", "int"),
                       ("cancelreason", "int"), ("statusdescription", "string"),
                       ("comments_editedby", "string"), ("comments_canceledby", "string"),
                       ("comments_date", "ts"), ("originalamount", "double"),
                       ("originalrate", "double")],
    "procedureevents_mv": [("row_id", "long"), ("subject_id", "long"), ("hadm_id", "long"),
                           ("icustay_id", "long"), ("starttime", "ts"), ("endtime", "ts"),
                           ("itemid", "long"), ("value", "double"), ("valueuom", "string"),
                           ("location", "string"), ("locationcategory", "string"),
                           ("storetime", "ts"), ("cgid", "long"), ("orderid", "long"),
                           ("linkorderid", "long"), ("ordercategoryname", "string"),
                           ("secondaryordercategoryname", "string"),
                           ("ordercategorydescription", "string"), ("isopenbag", "int"),
                           ("continueinnextdept", "int"), ("cancelreason", "int"),
                           ("statusdescription", "string"), ("comments_editedby", "string"),
                           ("comments_canceledby", "string"), ("comments_date", "ts")],
    "prescriptions": [("row_id", "long"), ("subject_id", "long"), ("hadm_id", "long"),
                      ("icustay_id", "long"), ("startdate", "ts"), ("enddate", "ts"),
                      ("drug_type", "string"), ("drug", "string"), ("drug_name_poe", "string"),
                      ("drug_name_generic", "string"), ("formulary_drug_cd", "string"),
                      ("gsn", "string"), ("ndc", "string"), ("prod_strength", "string"),
                      ("dose_val_rx", "string"), ("dose_unit_rx", "string"),
                      ("form_val_disp", "string"), ("form_unit_disp", "string"),
                      ("route", "string")],
    "microbiologyevents": [("row_id", "long"), ("subject_id", "long"), ("hadm_id", "long"),
                           ("chartdate", "ts"), ("charttime", "ts"), ("spec_itemid", "long"),
                           ("spec_type_desc", "string"), ("org_itemid", "long"),
                           ("org_name", "string"), ("isolate_num", "int"),
                           ("ab_itemid", "long"), ("ab_name", "string"),
                           ("dilution_text", "string"), ("dilution_comparison", "string"),
                           ("dilution_value", "double"), ("interpretation", "string")],
    "noteevents": [("row_id", "long"), ("subject_id", "long"), ("hadm_id", "long"),
                   ("chartdate", "date"), ("charttime", "ts"), ("storetime", "ts"),
                   ("category", "string"), ("description", "string"), ("cgid", "long"),
                   ("iserror", "int"), ("text", "string")],
    "d_items": [("row_id", "long"), ("itemid", "long"), ("label", "string"),
                ("abbreviation", "string"), ("dbsource", "string"), ("linksto", "string"),
                ("category", "string"), ("unitname", "string"), ("param_type", "string"),
                ("conceptid", "int")],
}

# Columns each table declares as always filled.
NOT_NULL: dict[str, list[str]] = {
    "patients": ["dob", "expire_flag", "gender", "row_id", "subject_id"],
    "admissions": ["admission_location", "admission_type", "admittime", "discharge_location",
                   "dischtime", "ethnicity", "hadm_id", "has_chartevents_data",
                   "hospital_expire_flag", "insurance", "row_id", "subject_id"],
    "icustays": ["dbsource", "first_careunit", "first_wardid", "hadm_id", "icustay_id",
                 "intime", "last_careunit", "last_wardid", "row_id", "subject_id"],
    "chartevents": ["charttime", "itemid", "row_id", "subject_id"],
    "labevents": ["charttime", "itemid", "row_id", "subject_id"],
    "outputevents": ["cgid", "charttime", "itemid", "row_id", "storetime", "subject_id"],
    "inputevents_mv": ["amount", "amountuom", "cancelreason", "cgid", "continueinnextdept",
                       "endtime", "hadm_id", "isopenbag", "itemid", "linkorderid",
                       "ordercategorydescription", "ordercategoryname",
                       "ordercomponenttypedescription", "orderid", "originalamount",
                       "originalrate", "patientweight", "row_id", "starttime",
                       "statusdescription", "storetime", "subject_id"],
    "procedureevents_mv": ["cancelreason", "cgid", "continueinnextdept", "endtime", "hadm_id",
                           "isopenbag", "itemid", "linkorderid", "ordercategorydescription",
                           "ordercategoryname", "orderid", "row_id", "starttime",
                           "statusdescription", "storetime", "subject_id", "value",
                           "valueuom"],
    "prescriptions": ["drug_type", "hadm_id", "row_id", "subject_id"],
    "microbiologyevents": ["chartdate", "row_id", "spec_type_desc", "subject_id"],
    "noteevents": ["category", "chartdate", "description", "row_id", "subject_id"],
    "d_items": ["dbsource", "itemid", "row_id"],
}

# Keys that must be unique besides row_id.
UNIQUE_KEYS: dict[str, list[str]] = {
    "patients": ["subject_id"], "admissions": ["hadm_id"], "icustays": ["icustay_id"],
    "d_items": ["itemid"], "inputevents_mv": ["orderid"], "procedureevents_mv": ["orderid"],
}

# Entity key each typed table is clustered by when written.
CLUSTER_BY: dict[str, list[str]] = {
    "patients": ["subject_id"], "admissions": ["subject_id", "hadm_id"],
    "icustays": ["subject_id", "icustay_id"], "chartevents": ["icustay_id", "charttime"],
    "labevents": ["subject_id", "charttime"], "outputevents": ["icustay_id", "charttime"],
    "inputevents_mv": ["icustay_id", "starttime"],
    "procedureevents_mv": ["icustay_id", "starttime"],
    "prescriptions": ["hadm_id", "startdate"], "microbiologyevents": ["hadm_id", "charttime"],
    "noteevents": ["hadm_id", "chartdate"], "d_items": ["itemid"],
}

RAW_TABLES = list(COLUMNS)


def schema(table: str) -> StructType:
    required = set(NOT_NULL.get(table, []))
    return StructType([StructField(n, _T[t], n not in required) for n, t in COLUMNS[table]])
