"""Codes and labels as they appear in the source systems and in messages to workers.

All comparisons are exact: case and whitespace matter.
"""

# Ticket groups.
SUPPORT = 1
RECOVERY = 2

# Ticket statuses. Tickets that are still open (1 and 2) earn nothing.
DONE = 3
CANCELLED = 4
CLOSED_OTHERWISE = 5
COUNTABLE_STATUSES = (DONE, CANCELLED, CLOSED_OTHERWISE)

# Vehicles.
CAR = "CARRO"
MOTO = "MOTO"

# Shift kinds.
DAY_SHIFT = "Diurno"
NIGHT_SHIFT = "Noturno"

# The roster's day type for a working day, and its clock statuses.
WORKDAY = "Trabalho"
ABSENT = "Falta"
CAME_LATE = "Atrasado"
LEFT_EARLY = "Antecipado"

# Penalty kinds.
ABSENCE = "Falta"
LATENESS = "Atraso"

# Display labels for flags in messages.
YES = "Sim"
NO = "Não"

# Review statuses of a submitted document, in chart stacking order.
PENDING = "pending"
APPROVED = "approved"
REJECTED = "rejected"
REVIEW_STATUSES = (PENDING, APPROVED, REJECTED)

# Conclusive outcomes of a spot check for ticket padding.
CONFIRMED = "confirmed"
CLEARED = "cleared"
