"""Built-in lookup tables and default labels for missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import literal_frame

UNKNOWN = "Desconocido"
NOT_REPORTED = "No Informado"
NO_CATEGORY = "Sin Categoría"

FEMALE = "Femenino"
MALE = "Masculino"
GENDER_CODES = {"F": FEMALE, "M": MALE}

NAME_DICTIONARY_SCHEMA = "entry_no bigint, name_key string, gender string"

# Given names for inferring gender when no dictionary is supplied. Order matters: if a customer's
# name matches several entries, the last entry takes precedence, and female names are listed last.
MALE_NAMES = """
    pedro luis jorge carlos pablo juan diego andres matias franco nicolas sebastian alejandro
    gabriel daniel martin lucas santiago miguel jose fernando roberto eduardo alberto gustavo
    ricardo mario cristian facundo ezequiel leandro maximiliano ignacio federico mariano hernan
    leonardo victor hugo emilio raul oscar sergio julian gonzalo rodrigo agustin tomas marcos
    philippe hector walter claudio marcelo ernesto ivan ariel damian patricio esteban german
    christian javier ruben horacio nestor alfredo cesar omar rafael manuel alan brian kevin
    lautaro thiago mateo joaquin alexis
""".split()
FEMALE_NAMES = """
    maria laura ana sofia carla lucia valeria fatima andrea paula gabriela marina florencia
    natalia carolina claudia patricia silvia beatriz monica susana veronica alejandra marcela
    fernanda romina paola vanesa sabrina lorena cecilia roxana miriam graciela daniela camila
    martina julieta valentina micaela belen celeste noelia aldana magali nadia brenda melina
    gisela ivana norma rosa elena teresa alicia viviana karina soledad estela liliana adriana
    mariela silvina analia barbara virginia jessica cynthia elizabeth erica mia emma agustina
    milagros ailén ailen morena paz
""".split()


def build_gender_lookup(spark: SparkSession) -> DataFrame:
    """Build a lookup table from source gender codes to standardized labels."""
    schema = "codigo_original string, genero_estandar string"
    return literal_frame(spark, GENDER_CODES.items(), schema)


def build_default_name_dictionary(spark: SparkSession) -> DataFrame:
    """Build a name-to-gender dictionary from the built-in given names."""
    name_genders = [(name, MALE) for name in MALE_NAMES] + [
        (name, FEMALE) for name in FEMALE_NAMES
    ]
    entries = ((entry_no, *pair) for entry_no, pair in enumerate(name_genders, start=1))
    return literal_frame(spark, entries, NAME_DICTIONARY_SCHEMA)
