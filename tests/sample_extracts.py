"""Small sample CSV extracts. All customers, orders and malformed lines are synthetic."""

from pathlib import Path

EXTRACTS = {
    "source_crm/cust_info.csv": [
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        "1,K1, Ann ,Lee,S,,2020-01-01",
        '2,K2,"Bo",Ray,M,M,2020-01-01',
        '3,K3,"Cy, Jr",Fox,M,M,2020-01-01',
    ],
    "source_crm/prd_info.csv": [
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        "1,KA-TE-P1,Tent,40,M ,2019-07-01 08:30:00,",
    ],
    "source_crm/sales_details_1.csv": [
        "any header",
        "A,P1,1,20240105,20240107,20240112,100,2,50",
        "A,P1,1,20240105,20240107,20240112,100,2,50",
    ],
    "source_crm/sales_details_2.csv": [
        "any header",
        "B,P9,2,0,,,,1,7",
        "",
        "C,P1,two,20240105,20240107,20240112,1,1,1",
    ],
    "source_erp/CUST_AZ12.csv": ["CID,BDATE,GEN", "NASK1,1980-02-03,F"],
    "source_erp/LOC_A101.csv": ["CID,CNTRY", "K-1,DE", "K-2,"],
    "source_erp/PX_CAT_G1V2.csv": [
        "ID,CAT,SUBCAT,MAINTENANCE",
        "KA_TE,Camping,Tents,Yes",
    ],
}


def write_extracts(folder: Path, leave_out: str | None = None) -> str:
    """Write the extracts with CRLF line endings and no trailing newline."""
    for name, lines in EXTRACTS.items():
        if name != leave_out:
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes("\r\n".join(lines).encode())
    return str(folder)
