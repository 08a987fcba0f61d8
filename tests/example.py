"""A small synthetic example dataset: eight sales line items and a holiday calendar."""

from pathlib import Path

HEADER = (
    "Invoice ID,Branch,City,Customer type,Gender,Product line,Unit price,Quantity,Tax 5%,Total,Date,Time,Payment,"
    "cogs,gross margin percentage,gross income,Rating"
)
LINES = [
    "I-01,A,Northport,Member,Female,Food,10.00,2,1.0,21.0,1/4/2019,9:05,Cash,20.00,4.761904762,1.0,9.2",
    "I-02,A,Northport,Member,Female,Food,100.00,10,50.0,1050.0,1/5/2019,13:08,Card,1000.00,4.761904762,50.0,7.0",
    "I-03,B,Midtown,Member,Female,Sports,40.00,1,2.0,42.0,1/6/2019,10:29,Wallet,40.00,4.761904762,2.0,",
    "I-04,B,Midtown,Member,Female,Home,70.00,1,3.5,73.5,2/12/2019,20:33,Cash,70.00,4.761904762,3.5,8.4",
    "I-05,C,Southbay,Member,Female,Beauty,24.90,1,1.245,26.145,02/13/2019,18:30,Card,24.90,4.761904762,1.245,5.3",
    "I-06,C,Southbay,Normal,Male,Fashion,70.01,3,10.5015,220.5315,3/2/2019,14:36,Wallet,210.03,4.761904762,10.5015,4.1",
    "I-06,C,Southbay,Normal,Male,Gadgets,40.01,2,4.001,84.021,3/2/2019,14:36,Wallet,80.02,4.761904762,4.001,4.1",
    "I-07,A,Northport,Member,Male,Food,95.00,4,19.0,399.0,1/4/2020,11:38,Cash,380.00,4.761904762,19.0,10.0",
]
# A branch changes city, an invoice gets a new rating, and Food gets an earlier first sale that widens the price range.
INCREMENTAL_LINES = [
    "I-03,B,Eastgate,Member,Female,Sports,40.00,1,2.0,42.0,1/6/2019,10:29,Wallet,40.00,4.761904762,2.0,6.5",
    "I-00,D,Westfield,Staff,Male,Food,190.00,1,9.5,199.5,7/19/2020,8:00,Voucher,190.00,4.761904762,9.5,8.0",
]
HOLIDAYS = [
    "name,date",
    "Winter Day,2024-01-04",
    "Founders Day,2024-02-12",
    "Leap Day,2024-02-29",
    "Harvest Eve,2024-03-02",
    "Harvest Day,2024-03-02",
    "Summer Day,2024-07-19",
]


def write_lines(path: Path, lines: list[str], line_ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def write_sales_csv(directory: Path, lines: list[str]) -> str:
    """Write the header and ``lines`` to sales.csv in ``directory`` and return the directory path."""
    write_lines(directory / "sales.csv", [HEADER, *lines])
    return str(directory)
