"""Table definitions for the three raw sales feeds, two drop folders and the star schema."""

# Columns of the main feed, in file order.
SALES_CELLS = (
    "id_fact",
    "titulo_pelicula",
    "genero",
    "clasificacion",
    "duracion_minutos",
    "fecha_estreno_pelicula",
    "nombre_teatro",
    "ciudad",
    "zona",
    "numero_sala",
    "capacidad_sala",
    "tipo_sala",
    "fecha_funcion",
    "ano",
    "mes",
    "dia_semana",
    "es_fin_semana",
    "trimestre",
    "boletos_vendidos",
    "precio_boleto_cop",
    "ingreso_total_cop",
)

# The room types and their fixed ids.
ROOM_TYPE_IDS = {"2D": 1, "3D": 2, "VIP": 3, "XD": 4}

FEEDS = ("wide_sales", "keyed_sales", "named_sales")
FACTS = "fact_sales"

# Primary key column of each star schema table.
ID_COLUMNS = {
    "dim_film": "film_id",
    "dim_theater": "theater_id",
    "dim_room": "room_id",
    "dim_date": "date_id",
    "dim_room_type": "room_type_id",
    FACTS: "sale_id",
}
STAR_TABLES = tuple(ID_COLUMNS)
DIMENSION_TABLES = tuple(table for table in STAR_TABLES if table != FACTS)
MEMBER_IDS = tuple(ID_COLUMNS[table] for table in DIMENSION_TABLES)

# Fact rows that match on these columns represent the same sale.
FACT_NATURAL_KEY = (*MEMBER_IDS, "tickets", "price")

# The five foreign keys as named in the feeds, mapped to the dimensions they reference.
FEED_IDS = {
    "id_pelicula": "dim_film",
    "id_teatro": "dim_theater",
    "id_sala": "dim_room",
    "id_fecha": "dim_date",
    "id_tipo_sala": "dim_room_type",
}

AUDIT_COLUMNS = ("created_at", "created_by", "modified_at", "modified_by")
_AUDIT_SCHEMA = "created_at timestamp_ntz, created_by string, modified_at timestamp_ntz, modified_by string"

SCHEMAS = {
    "wide_sales": (
        "source_file string, line_no bigint, received_at timestamp_ntz, "
        + ", ".join(f"{cell} string" for cell in SALES_CELLS)
    ),
    "keyed_sales": (
        "source_file string, received_at timestamp_ntz, id_fact bigint, id_pelicula bigint, "
        "id_teatro bigint, id_sala bigint, id_fecha bigint, id_tipo_sala bigint, "
        "boletos_vendidos bigint, precio_boleto string, ingreso_total double, "
        "fecha_carga timestamp_ntz"
    ),
    "named_sales": (
        "source_file string, received_at timestamp_ntz, titulo string, nombre_teatro string, "
        "ciudad string, numero_sala int, tipo string, fecha string, boletos_vendidos bigint, "
        "precio_boleto string, ingreso_total double"
    ),
    "landing_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "landing_drops": (
        "drop_id bigint, file_path string, dropped_at timestamp_ntz, file_bytes binary"
    ),
    "dim_film": (
        "film_id bigint, title string, genre string, rating string, runtime int, "
        f"release_date date, {_AUDIT_SCHEMA}"
    ),
    "dim_theater": f"theater_id bigint, theater string, city string, zone_name string, {_AUDIT_SCHEMA}",
    "dim_room": f"room_id bigint, room_title string, room_number int, capacity int, {_AUDIT_SCHEMA}",
    "dim_date": (
        "date_id bigint, show_date date, show_year int, show_month int, show_day int, "
        "weekday_name string"
    ),
    "dim_room_type": "room_type_id bigint, room_type string",
    FACTS: (
        "sale_id bigint, film_id bigint, theater_id bigint, date_id bigint, room_type_id bigint, "
        "room_id bigint, tickets int, price decimal(10,2), revenue decimal(12,2), "
        "loaded_at timestamp_ntz"
    ),
}


def get_column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]
