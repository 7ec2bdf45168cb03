"""Clinical dictionaries: item ids, plausibility bounds, units and lexicons.

These values define the dataset and must stay exactly as listed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Concept:
    """A measured concept: its codes, an optional unit conversion and the
    validity interval of the raw value (open unless hi_closed)."""
    name: str
    codes: tuple[int, ...]
    lo: float | None = None
    hi: float | None = None
    hi_closed: bool = False
    convert: str | None = None  # 'f_to_c'

    def valid(self, v: Column) -> Column:
        cond = F.lit(True)
        if self.lo is not None:
            cond = cond & (v > F.lit(self.lo))
        if self.hi is not None:
            cond = cond & ((v <= F.lit(self.hi)) if self.hi_closed else (v < F.lit(self.hi)))
        return cond

    def value(self, v: Column) -> Column:
        if self.convert == "f_to_c":
            return (v - 32) / 1.8
        return v


# Vital signs: chart item ids and validity of the raw value.
VITALS: tuple[Concept, ...] = (
    Concept("hr", (211, 220045), 0, 300),
    Concept("sbp", (51, 442, 455, 6701, 220179, 220050), 0, 400),
    Concept("dbp", (8368, 8440, 8441, 8555, 220180, 220051), 0, 300),
    Concept("mbp", (456, 52, 6702, 443, 220052, 220181, 225312), 0, 300),
    Concept("rr", (615, 618, 220210, 224690), 0, 70),
    Concept("temp_f", (223761, 678), 70, 120, convert="f_to_c"),
    Concept("temp_c", (223762, 676), 10, 50),
    Concept("spo2", (646, 220277), 0, 100, hi_closed=True),
    Concept("glucose", (807, 811, 1529, 3745, 3744, 225664, 220621, 226537), 0, None),
)
# Output concept of each vital rule (both temperature rules feed 'temp').
VITAL_NAMES = ("hr", "sbp", "dbp", "mbp", "rr", "temp", "spo2", "glucose")
VITAL_OUTPUT = {"temp_f": "temp", "temp_c": "temp"}
# Constants that end the vital imputation ladder (after the population mean).
VITAL_DEFAULTS = {"hr": 80.0, "sbp": 120.0, "dbp": 80.0, "mbp": 90.0, "rr": 16.0,
                  "temp": 37.0, "spo2": 98.0, "glucose": 120.0}
# The same for the smallest and largest value of a bin.
VITAL_RANGE_DEFAULTS = {"hr": (70.0, 90.0), "sbp": (110.0, 130.0), "dbp": (70.0, 90.0), "mbp": (80.0, 100.0),
                        "rr": (14.0, 18.0), "temp": (36.5, 37.5), "spo2": (96.0, 100.0), "glucose": (100.0, 140.0)}

# Laboratory analytes: lab item ids and the cap above which a value is void.
LABS: tuple[tuple[str, tuple[int, ...], float], ...] = (
    ("aniongap", (50868,), 10000), ("albumin", (50862,), 10), ("bands", (51144,), 100),
    ("bicarbonate", (50882,), 10000), ("bilirubin", (50885,), 150),
    ("creatinine", (50912,), 150), ("chloride", (50806, 50902), 10000),
    ("glucose", (50809, 50931), 10000), ("hematocrit", (50810, 51221), 100),
    ("hemoglobin", (50811, 51222), 50), ("lactate", (50813,), 50),
    ("platelet", (51265,), 10000), ("potassium", (50822, 50971), 30),
    ("ptt", (51275,), 150), ("inr", (51237,), 50), ("pt", (51274,), 150),
    ("sodium", (50824, 50983), 200), ("bun", (51006,), 300), ("wbc", (51300, 51301), 1000),
)
LAB_NAMES = tuple(n for n, _, _ in LABS)
# Constants that end the lab imputation ladder, where the ladder has one.
LAB_DEFAULTS = {"bilirubin": 1.0, "creatinine": 1.0, "glucose": 120.0, "hemoglobin": 12.0,
                "lactate": 1.5, "platelet": 250.0, "potassium": 4.0, "ptt": 30.0, "inr": 1.0,
                "pt": 12.0, "sodium": 140.0, "bun": 15.0, "wbc": 8.0}
# Labs filled by neighbours first, and labs filled from means only.
LABS_WITH_NEIGHBOURS = ("bilirubin", "creatinine", "lactate", "platelet", "ptt", "inr",
                        "pt", "bun", "wbc")
LABS_MEANS_ONLY = ("glucose", "hemoglobin", "sodium", "potassium")

# Glasgow coma scale parts: chart item ids per part and its default.
GCS_MOTOR = (454, 223901)
GCS_VERBAL = (723, 223900)
GCS_EYES = (184, 220739)
GCS_DEFAULTS = {"motor": 6, "verbal": 5, "eyes": 4}
# Verbal answers that mean the patient is intubated (verbal scored 0).
GCS_INTUBATED_TEXT = ("1.0 et/trach", "no response-ett")

# Urine output items (output events); 227488 is irrigant in, counted negated.
URINE_ITEMS = (40055, 43175, 40069, 40094, 40715, 40473, 40085, 40057, 40056, 40405,
               40428, 40086, 40096, 40651, 226559, 226560, 226561, 226584, 226563, 226565,
               226567, 226557, 226558, 227488, 227489)
IRRIGANT_IN = 227488

# Body weight chart items: in kg, in lb and in oz, with factors to kg.
WEIGHT_KG = (762, 763, 3723, 3580, 226512)
WEIGHT_LB = (3581,)
WEIGHT_OZ = (3582,)
LB_TO_KG = 0.45359237
OZ_TO_KG = 0.0283495231

# Vasopressor infusion items (metavision).
VASOPRESSORS = {"norepinephrine": 221906, "epinephrine": 221289, "dopamine": 221662,
                "dobutamine": 221653}
# The same drugs in carevue charts, and those of the items whose rate is not yet per kg.
VASOPRESSORS_CV = {"norepinephrine": (30047, 30120), "epinephrine": (30044, 30119, 30309),
                   "dopamine": (30043, 30307), "dobutamine": (30042, 30306)}
VASOPRESSORS_CV_PER_MINUTE = (30047, 30044)

# Blood-gas lab items.
LAB_PO2 = 50821
LAB_PCO2 = 50818
LAB_PH = 50820
LAB_FIO2 = 50816
LAB_SPECIMEN = 50800
LAB_BASE_EXCESS = 50802
LAB_HCO3_BG = 50803
LAB_SO2 = 50817
SPO2_ITEMS = (646, 220277)
# Charted FiO2 items.
FIO2_CHART = (223835, 3420, 3422, 190)

# Care-withdrawal phrases searched in notes (case-insensitive substrings).
WITHDRAWAL_PHRASES = (
    "withdraw treatment", "comfort care", "comfort measures only", "care withdrawn at",
    "care withdrawn @", "transitioned to comfort", "withdraw life support",
    "terminal extubation", "extubated for comfort", "terminal wean",
    "aggressive measures stopped", "family agreed to comfort", "de-escalation of care",
    "palliative care only", "ventilator removed for comfort", "goal of care changed to comfort",
    "no escalation of care", "code status changed", "transitioned to palliative care",
    "withdraw ventilator support", "extubated for comfort only", "de-escalated care plan",
    "comfort-focused care", "focus on comfort",
)

# Antibiotic name patterns (LIKE bodies; '%' matches any run of characters).
ANTIBIOTIC_PATTERNS = (
    "adoxa", "ala-tet", "alodox", "amikacin", "amikin", "amoxicillin",
    "amoxicillin%clavulanate", "clavulanate", "ampicillin", "augmentin", "avelox", "avidoxy",
    "azactam", "azithromycin", "aztreonam", "axetil", "bactocill", "bactrim", "bethkis",
    "biaxin", "bicillin l-a", "cayston", "cefazolin", "cedax", "cefoxitin", "ceftazidime",
    "cefaclor", "cefadroxil", "cefdinir", "cefditoren", "cefepime", "cefotetan", "cefotaxime",
    "cefpodoxime", "cefprozil", "ceftibuten", "ceftin", "cefuroxime ", "cefuroxime",
    "cephalexin", "chloramphenicol", "cipro", "ciprofloxacin", "claforan", "clarithromycin",
    "cleocin", "clindamycin", "cubicin", "dicloxacillin", "doryx", "doxycycline", "duricef",
    "dynacin", "ery-tab", "eryped", "eryc", "erythrocin", "erythromycin", "factive",
    "flagyl", "fortaz", "furadantin", "garamycin", "gentamicin", "kanamycin", "keflex",
    "ketek", "levaquin", "levofloxacin", "lincocin", "macrobid", "macrodantin", "maxipime",
    "mefoxin", "metronidazole", "minocin", "minocycline", "monodox", "monurol", "morgidox",
    "moxatag", "moxifloxacin", "myrac", "nafcillin sodium", "nicazel doxy 30",
    "nitrofurantoin", "noroxin", "ocudox", "ofloxacin", "omnicef", "oracea", "oraxyl",
    "oxacillin", "pc pen vk", "pce dispertab", "panixine", "pediazole", "penicillin",
    "periostat", "pfizerpen", "piperacillin", "tazobactam", "primsol", "proquin", "raniclor",
    "rifadin", "rifampin", "rocephin", "smz-tmp", "septra", "septra ds", "septra", "solodyn",
    "spectracef", "streptomycin sulfate", "sulfadiazine", "sulfamethoxazole", "trimethoprim",
    "sulfatrim", "sulfisoxazole", "suprax", "synercid", "tazicef", "tetracycline",
    "timentin", "tobi", "tobramycin", "trimethoprim", "unasyn", "vancocin", "vancomycin",
    "vantin", "vibativ", "vibra-tabs", "vibramycin", "zinacef", "zithromax", "zmax", "zosyn",
    "zyvox",
)

# Input categories counted as fluid volume for the fluid dose.
FLUID_CATEGORIES = ("Fluids/Intake", "Blood Products/Colloids")
# Fluid dose class edges (mL per bin) and vasopressor dose class edges (mcg/kg/min).
FLUID_EDGES = (50.0, 180.0, 530.0)
VASO_EDGES = (0.08, 0.22, 0.45)

# Time grid: bin offsets in hours relative to onset, and the bin width.
GRID_START, GRID_STOP, GRID_STEP = -24, 52, 4
