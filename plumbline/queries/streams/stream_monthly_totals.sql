FROM {{monthly_permit_totals}}
