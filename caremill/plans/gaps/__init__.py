"""Care gap source attribution and provider decision reporting.

A gap is a known or suspected condition (HCC) that awaits a provider's confirmation.
"""
