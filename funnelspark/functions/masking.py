"""PII masking for views. Each function takes and returns a SQL expression and preserves nulls."""

MASK = "***"


def mask_phone(phone: str, visible: int = 4) -> str:
    """Mask every digit before the last `visible` characters."""
    prefix = f"left({phone}, length({phone}) - {visible})"
    return (
        f"translate({prefix}, '0123456789', '**********') || right({phone}, {visible})"
    )


def mask_email(email: str) -> str:
    """Mask everything before the last '@', or the entire value if it has no '@'."""
    return f"'{MASK}' || regexp_extract({email}, r'@[^@]*\\z', 0)"


def mask_name(name: str) -> str:
    """Mask everything after the first character."""
    return f"left({name}, 1) || '{MASK}'"
