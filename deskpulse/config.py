"""Business constants of the service desk, kept in one place.

Every operator takes these as defaults and accepts overrides, so a team with
other SLA limits or shift boundaries changes arguments, not code.
"""

from __future__ import annotations

import datetime as dt

# Priority texts exactly as the ticket exports write them, P1 to P5.
PRIORITY_TEXTS = ("1 - Crítica", "2 - Alta", "3 - Média", "4 - Baixa", "5 - Muito Baixa")

# SLA resolution limit in hours per exact priority text (P1 4 h, P2 4 h, P3 12 h, P4 24 h, P5 96 h).
SLA_LIMIT_HOURS = {
    "1 - Crítica": 4,
    "2 - Alta": 4,
    "3 - Média": 12,
    "4 - Baixa": 24,
    "5 - Muito Baixa": 96,
}

HIGH_PRIORITIES = ("1 - Crítica", "2 - Alta")

# Ticket status values of the service desk.
STATUS_NO_INTERVENTION = "Sem Intervenção"
STATUS_AUTO_CLOSED = "Encerrado Automaticamente"
STATUS_CLOSED = "Encerrado"
STATUS_WAITING_PROBLEM = "Aguardando Problema"
STATUSES = (STATUS_WAITING_PROBLEM, STATUS_CLOSED, STATUS_AUTO_CLOSED, STATUS_NO_INTERVENTION)
CLOSED_STATUSES = (STATUS_CLOSED, STATUS_AUTO_CLOSED)
AUTO_STATUSES = (STATUS_NO_INTERVENTION, STATUS_AUTO_CLOSED)

OPENED_BY_MONITORING = "Monitoramento"
OPENED_BY_MANUAL = "Manual"

# Six-hour shifts: name and starting hour; each ends where the next begins.
SHIFTS = (("Madrugada", 0), ("Manhã", 6), ("Tarde", 12), ("Noite", 18))
SHIFT_NAMES = tuple(name for name, _ in SHIFTS)

MTTR_TARGET_HOURS = 48.0
MTTR_CAP_HOURS = 720.0
SLA_TARGET = 0.95

# Default as-of date of the dashboards.
DEFAULT_REF = dt.date(2025, 12, 9)
# First day of the series the models are trained on.
SERIES_START = dt.date(2025, 1, 1)

# Placeholder texts that mean "no value" in dimension columns, compared case-blind.
PLACEHOLDER_VALUES = ("nan", "none", "null", "-", "sem_grupo")

# Fill values written by cleaning.
NO_CONFIG_ITEM = "SEM_IC"
OTHERS = "OUTROS"

# Stop words dropped from descriptions: Portuguese and English function words
# and service-desk boilerplate.
STOP_WORDS = (
    "a", "ao", "aos", "as", "com", "como", "da", "das", "de", "do", "dos", "e", "em", "entre",
    "era", "essa", "esse", "esta", "este", "foi", "ha", "isso", "isto", "ja", "mais", "mas",
    "na", "nas", "nao", "no", "nos", "o", "os", "ou", "para", "pela", "pelas", "pelo", "pelos",
    "por", "que", "se", "sem", "ser", "seu", "sua", "sao", "tem", "um", "uma", "the", "and",
    "for", "with", "from", "that", "this", "are", "was", "were", "has", "have", "had", "not",
    "but", "all", "any", "can", "will", "into", "over", "under", "out", "off", "per", "via",
    "on", "of", "to", "in", "at", "by", "is", "it", "be", "as", "or", "an", "srv", "inc",
)
