"""Relational operators over the register: staging models, marts, reports, audits and analytics."""
