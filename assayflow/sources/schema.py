"""Assay export schema: an index, three targets and 210 molecular descriptors."""

from pyspark.sql import DataFrame

from assayflow.functions.columns import LABEL, ROW_ID

# Activity, toxicity and selectivity (their ratio), and their column names in stored tables.
TARGETS = ("ic50", "cc50", "si")
LOG_TARGETS = tuple(f"log_{target}" for target in TARGETS)
STORED_TARGET_NAMES = {"ic50_mm": "ic50", "cc50_mm": "cc50"}

CANDIDATE_ID = "candidate_id"

# Columns that identify a row rather than describe the compound.
IDENTIFIERS = (
    ROW_ID,
    "compound_id",
    CANDIDATE_ID,
    "submitted_at",
    "file_name",
    "record_no",
)


def _numbered_names(prefix: str, count: int) -> list[str]:
    """Return numbered column names in the lexicographic order that exports use: 1, 10, 11, ..., 2, ..."""
    return sorted(f"{prefix}{number}" for number in range(1, count + 1))


def _prefixed_names(prefix: str, names: str) -> list[str]:
    return [prefix + name for name in names.split()]


# Substructure names of the fragment count descriptors, in export order.
_FRAGMENT_NAMES = """
    al_coo al_oh al_oh_notert arn ar_coo ar_n ar_nh ar_oh coo coo2 c_o c_o_nocoo c_s hoccn imine nh0 nh1 nh2 n_o
    ndealkylation1 ndealkylation2 nhpyrrole sh aldehyde alkyl_carbamate alkyl_halide allylic_oxid amide amidine
    aniline aryl_methyl azide azo barbitur benzene benzodiazepine bicyclic diazo dihydropyridine epoxide ester ether
    furan guanido halogen hdrzine hdrzone imidazole imide isocyan isothiocyan ketone ketone_topliss lactam lactone
    methoxy morpholine nitrile nitro nitro_arom nitro_arom_nonortho nitroso oxazole oxime para_hydroxylation phenol
    phenol_noorthohbond phos_acid phos_ester piperdine piperzine priamide prisulfonamd pyridine quatn sulfide
    sulfonamd sulfone term_acetylene tetrazole thiazole thiocyan thiophene unbrch_alkane urea
"""

SURFACE_CHARGE_DESCRIPTORS = tuple(_numbered_names("peoe_vsa", 14))

# The descriptors in export order.
DESCRIPTORS = (
    *"maxabsestateindex maxestateindex minabsestateindex minestateindex qed sps".split(),
    *"molwt heavyatommolwt exactmolwt numvalenceelectrons numradicalelectrons".split(),
    *"maxpartialcharge minpartialcharge maxabspartialcharge minabspartialcharge".split(),
    *_numbered_names("fpdensitymorgan", 3),
    *_prefixed_names("bcut2d_", "mwhi mwlow chghi chglo logphi logplow mrhi mrlow"),
    *"avgipc balabanj bertzct".split(),
    *_prefixed_names("chi", "0 0n 0v 1 1n 1v 2n 2v 3n 3v 4n 4v"),
    *"hallkieralpha ipc kappa1 kappa2 kappa3 labuteasa".split(),
    *SURFACE_CHARGE_DESCRIPTORS,
    *_numbered_names("smr_vsa", 10),
    *_numbered_names("slogp_vsa", 12),
    "tpsa",
    *_numbered_names("estate_vsa", 11),
    *_numbered_names("vsa_estate", 10),
    *"fractioncsp3 heavyatomcount nhohcount nocount".split(),
    *_prefixed_names("numaliphatic", "carbocycles heterocycles rings"),
    *_prefixed_names("numaromatic", "carbocycles heterocycles rings"),
    *"numhacceptors numhdonors numheteroatoms numrotatablebonds".split(),
    *_prefixed_names("numsaturated", "carbocycles heterocycles rings"),
    *"ringcount mollogp molmr".split(),
    *_prefixed_names("fr_", _FRAGMENT_NAMES),
)

EXPORT_FIELDS = ("row_index", *TARGETS, *DESCRIPTORS)

# Small, interpretable feature sets for models that work without feature selection.
BULK_PROPERTIES = ("molwt", "mollogp", "tpsa", "qed", "fractioncsp3")
CORE_DESCRIPTORS = (*BULK_PROPERTIES, "ringcount", *SURFACE_CHARGE_DESCRIPTORS)


def value_columns(df: DataFrame) -> list[str]:
    """Return all non-identifier columns in schema order."""
    return [name for name in df.columns if name not in IDENTIFIERS]


def feature_columns(df: DataFrame) -> list[str]:
    """Return the columns usable as model features, excluding identifiers, targets and the label."""
    return [
        name
        for name in value_columns(df)
        if name not in (*TARGETS, *LOG_TARGETS, LABEL)
    ]
