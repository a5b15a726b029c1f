"""Data dictionary for the published tables and columns. Descriptions are stored in the catalog."""

from wardlens import rules

TABLE_DESCRIPTIONS = {
    "dim_municipio": "One row per municipality: its regions, population and hospital beds.",
    "fato_internacao_mes": "Admissions, amount paid and mean stay by municipality and month.",
    "fato_cid_capitulo": "Admissions in the twelve months by municipality and ICD-10 chapter.",
    "fato_uf_mes": "Admissions by state and month, from the national tabulation.",
    "cnes_estabelecimentos": "Each hospital facility's registry document, stored whole.",
    "ext_ibge_municipios": "The territory, read in place from its CSV files.",
    "ext_ibge_populacao": "Population estimates, read in place from their CSV files.",
    "mv_indicadores_municipio": "Demand, occupancy, cost and capacity alert of every municipality.",
    "mv_clusters_municipio": "The pressure profile that k-means gives each modelled municipality.",
    "mv_ranking_criticidade": "Acute-care municipalities in the order in which to act on them.",
    "mv_tendencia_municipio": "The trend line through each busy municipality's monthly admissions.",
    "vw_serie_estado": "One row per month for the whole state: admissions, amount and mean cost.",
    "vw_perfil_assistencial": "Each diagnosis chapter's admissions and share of the state's total.",
    "vw_capacidade_rede": "Each municipality's beds and occupancy beside its hospital facilities.",
    "vw_painel_regional": "Population, beds, demand, spending and alerts by intermediate region.",
    "vw_cnes_estabelecimentos": "One typed row per hospital facility of the registry.",
}

COLUMN_DESCRIPTIONS = {
    "alerta_capacidade": (
        "Capacity alert: critical from 100% occupancy and attention from 85%. Not applicable to"
        " long-stay municipalities or those without admissions."
    ),
    "ano": "Year of the population estimate.",
    "campos": "Number of top-level keys in the document.",
    "capitulo_cid10": "Name of the ICD-10 chapter, or its code if it has no name.",
    "classificacao": "Movement of demand, by monthly change with edges at -1, -0.25, 0.25 and 1%.",
    "cluster": "Number of the learned group.",
    "codigo": "Code of the place, on which all sources are matched.",
    "codigo_capitulo": "Code of the ICD-10 chapter.",
    "codigo_cnes": "The facility's code in the national registry.",
    "codigo_ibge": "Municipality code followed by its check digit.",
    "codigo_tipo_unidade": "The registry's code for the type of unit.",
    "custo_medio": "Summed amount over summed admissions, in reais.",
    "custo_medio_internacao": "Amount paid per admission, in reais.",
    "documento": "The registry document as JSON text.",
    "esfera_administrativa": "Level of government that runs the facility.",
    "estabelecimentos_hospitalares": "Hospital facilities in the municipality.",
    "giro_leito_ano": "Admissions per public bed in the twelve months.",
    "id": "SHA-256 hash of the document.",
    "inclinacao_mes": "Slope of the trend line, in admissions per month.",
    "indice_criticidade": "Score from 0 to 100 of occupancy, demand, scarcity and acceleration.",
    "internacoes": "Admissions paid by the public system.",
    "internacoes_12m": "Admissions paid by the public system in the twelve months.",
    "internacoes_mil_hab": "Admissions in the twelve months per 1,000 inhabitants.",
    "latitude": "Latitude of the facility, in decimal degrees.",
    "leitos_10k_hab": "The region's public beds per 10,000 of its inhabitants.",
    "leitos_existentes": "All hospital beds, public and private.",
    "leitos_sus": "Hospital beds open to the public system.",
    "leitos_sus_10k_hab": "Public beds per 10,000 inhabitants; 0 without a population.",
    "longitude": "Longitude of the facility, in decimal degrees.",
    "media_mensal": "Mean admissions over the months that have a row.",
    "media_permanencia": "Mean stay in days; over several months, the mean of the monthly means.",
    "mesorregiao": "Mesoregion of the municipality.",
    "municipio": "Name of the municipality. Names repeat, so join on the code.",
    "municipios": "Number of municipalities.",
    "municipios_atencao": "Municipalities whose alert calls for attention.",
    "municipios_criticos": "Municipalities whose alert is critical.",
    "nome_fantasia": "Trading name of the facility.",
    "ocupacao_estimada_pct": (
        "Bed-days used over public bed-days offered, in percent. An estimate that can pass 100;"
        " null without public beds."
    ),
    "participacao_pct": "Share of all admissions, in percent.",
    "perfil_cluster": "Business name of the learned group, from its occupancy and bed supply.",
    "perfil_dominante": "The ICD-10 chapter with the most admissions.",
    "perfil_permanencia": "Kind of care by mean stay: elevated from 8 days and long from 20.",
    "periodo": "Month, as YYYY-MM.",
    "populacao": "Estimated inhabitants.",
    "posicao": "Place in the ranking; 1 is the most urgent.",
    "r2": "How well the line fits, from 0 to 1. Below 0.4, read the change as noise.",
    "razao_social": "Legal name of the facility.",
    "recurso_milhoes": "Amount paid in the twelve months, in millions of reais.",
    "regiao": "Name of the intermediate region.",
    "regiao_imediata": "Immediate region of the municipality.",
    "regiao_intermediaria": "Intermediate region of the municipality, the level used for planning.",
    "tem_atend_hospitalar": "1 if the facility admits patients, else 0.",
    "tem_centro_cirurgico": "1 if the facility has a surgical centre, else 0.",
    "tem_centro_neonatal": "1 if the facility has a neonatal centre, else 0.",
    "tem_centro_obstetrico": "1 if the facility has an obstetric centre, else 0.",
    "tem_rede_hospitalar": "Whether the municipality has any hospital bed.",
    "turno_atendimento": "Shifts during which the facility is open.",
    "uf": "Name of the state.",
    "unidades_com_centro_cirurgico": "Facilities with a surgical centre.",
    "unidades_com_centro_neonatal": "Facilities with a neonatal centre.",
    "unidades_com_centro_obstetrico": "Facilities with an obstetric centre.",
    "valor_total": "Amount paid, in reais.",
    "valor_total_12m": "Amount paid in the twelve months, in reais.",
    "variacao_anualizada_pct": "Twelve times the monthly change, in percent; not compounded.",
    "variacao_mensal_pct": "Slope of the trend line as a percentage of the monthly mean.",
    "variacao_trimestral_pct": "Change in admissions from first to last quarter, in percent.",
}

# All values that each column's classification rule can produce.
DOMAINS = {
    "alerta_capacidade": rules.ALERTS,
    "perfil_permanencia": rules.STAY_PROFILES,
    "classificacao": rules.TREND_CLASSES,
}

# Filter values documented for downstream consumers. Unlike the data, they spell the stable trend
# with an accent and list only four cluster labels, so filtering on them can silently miss rows.
DECLARED_DOMAINS = {
    "alerta_capacidade": rules.ALERTS,
    "perfil_permanencia": rules.STAY_PROFILES,
    "classificacao": ("Alta forte", "Alta", "Estável", "Queda", "Queda forte"),
    "perfil_cluster": (
        rules.PRESSURED_HUB,
        rules.PRESSURED_NETWORK,
        rules.REGIONAL_HOSPITAL_SEAT,
        rules.SLACK_NETWORK,
    ),
}
