"""Claims reports: payer performance, spending, receivables and billing audits."""
