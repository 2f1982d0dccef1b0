"""A synthetic eight-row CSV export, small enough to compute every expected result by hand.

Rows 0, 1, 3, 5 and 7 are sales. Row 2 is a cancellation, 4 has no customer and 6 has a zero price.
"""

SMALL_EXPORT = [
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country",
    "500,A1,MUG,2,2011-11-07 09:00:00,1.50,1.0,UK",
    '500,B2,"7"" LAMP, RED",1,2011-11-07 09:00:00,10.00,1.0,UK',
    "C501,A1,MUG,-1,2011-11-07 10:00:00,1.50,1.0,UK",
    "502,A1,MUG LARGE,3,2011-11-08 00:00:00,2.00,1.0,France",
    "503,B2,LAMP,5,2011-11-08 12:00:00,99.00,,UK",
    "504,C3,,4,2011-11-08 13:00:00,0.25,2.0,Spain",
    "505,B2,LAMP,1,2011-11-09 08:00:00,0,2.0,Spain",
    "506,B2,LAMP,2,2012-11-08 00:00:01,10.00,1.0,UK",
]
