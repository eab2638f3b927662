"""Load rules, passed as data so the same job can check any feed."""

from __future__ import annotations

from dataclasses import dataclass, field

# Statuses a booking event may carry after standardisation.
ALLOWED_STATUSES = ("CONFIRMED", "CANCELLED", "MODIFIED", "NO_SHOW")

# Payment codes of the export and the labels the fact stores for them;
# matching is exact and case-sensitive, other values pass through unchanged.
PAYMENT_LABELS = {
    "credit_card": "Credit Card",
    "debit_card": "Debit Card",
    "paypal": "PayPal",
    "bank_transfer": "Bank Transfer",
    "pay_at_hotel": "Pay at Hotel",
    "wallet": "Wallet",
}

# A batch whose rejected share is above this is halted; exactly 5% loads.
REJECT_THRESHOLD = 0.05


@dataclass(frozen=True)
class LoadRules:
    """Everything the load checks and maps, with the booking feed's defaults.

    broadcast_limit_bytes caps the measured size of a dimension that may be
    broadcast to every task; a larger dimension is joined by shuffle.
    key_shares is the number of tasks that the rows of one key are then dealt over,
    and so how often the dimension is repeated.
    """

    allowed_statuses: tuple[str, ...] = ALLOWED_STATUSES
    payment_labels: dict[str, str] = field(default_factory=lambda: dict(PAYMENT_LABELS))
    reject_threshold: float = REJECT_THRESHOLD
    broadcast_limit_bytes: int = 64 * 1024 * 1024
    key_shares: int = 32


DEFAULT_RULES = LoadRules()
