"""Hand-written PII examples, separate from the tagger's seed table. All people, addresses and keys are fictitious.

`«kind:text»` marks a PII span.
"""

import re

# Development set: the seed table was revised based on its errors on these lines.
ANNOTATED_LINES = """
«name:John Smith» was admitted on Tuesday with chest pains.
The detective lodged at «street:221B Baker Street» for many years.
API_KEY=«secret:3f9a0c1d7e5b2a8c4d6e0f1a9b8c7d6e»
{"password":"«secret:3f9a0c1d7e5b2a8c4d6e»","retries":3}
I had lunch with «name:Sarah Whitcombe» and we went over the budget.
The keys are with Mr. «name:Okonkwo» on the third floor.
Our thanks go to «name:Priya Raghunathan» for proofreading the manuscript.
«name:Tobiah Lindqvist» said the bridge would reopen in spring.
If nobody answers, try «name:Kate O'Donnell» in accounts.
The flat was rented by «name:Miguel Ferreira-Santos» until last autumn.
Best regards, «name:Ingrid Halvorsen»
Emergency contact: «name:Linda Marsh», «local_phone:(415) 555-0188»
Photo by «name:Daniel K. Rowntree», used with permission.
A letter from «name:Margaret Ashby» arrived two days later.
The cup went to «name:Zofia Wrzesniak» for the second year running.
Hi «name:Emma», could you look at the draft before Friday?
Her brother «name:Anselm Duquette» runs the bakery now.
{"id": 7, "name": "«name:Oksana Bilyk»", "active": true}
Police have identified the driver as «name:Kevin Prendergast», 44, of Leeds.
Please forward my post to «street:14 Larkspur Close», Reading.
We moved into «street:1820 North Maple Avenue» in 2009.
«street:77 Quarry Rd», Springfield, IL 62704
The parcel was left outside «street:9 Harbour View Terrace» in the rain.
billing_address: «street:450 Alder Court»
You can get hold of me on «local_phone:555-014-2291» most evenings.
Her mobile is «local_phone:07700 900461» if it is urgent.
Questions? Phone «local_phone:020 7946 0713» between nine and five.
Leave a message at «local_phone:(212) 555-0147» and we will get back to you.
His social security number, «id_number:512-44-9087», was printed on the envelope.
Passport number: «id_number:K48213907»
employee,ssn=«id_number:078-55-1121»,grade=4
She was born on «birth_date:3 March 1984» in a village near the coast.
D.O.B. «birth_date:11/23/1979»
Date of birth: «birth_date:July 9, 1991»
{"dob":"«birth_date:1968-02-14»","city":"Porto"}
export PAYMENTS_SECRET_KEY="«secret:mk_test_Zq81LmXv02PaTt7Rk3Bn»"
DB_PASSWORD=«secret:tr0mbone77»
curl -H "Authorization: Bearer «secret:eyJmYWtlIjoxfQ.bWFkZVVw9.Qx7Lk2Pz81Mn»" localhost
client = Client(api_key='«secret:9c1e77aa04b34f0e8d52c6b1f3a09e44»', timeout=30)
The wifi password is «secret:Sunflower2019» but do not share it.
https://files.test/get?id=4&access_token=«secret:Yh72KdPq09sLx1VbN4mT»&page=2
  smtp_password: «secret:w9Kd2xQ7pL0z»
Server=db1;User=app;Pwd=«secret:Gr33nTeapot»;
Please write to the Customer Support Team if the problem persists.
New York was the largest port on the coast by 1850.
The Royal Albert Hall reopened on 12 May 2021.
Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8 last week.
Your password must be at least twelve characters long.
Chapter 4 Getting Started With Tables
Order 48213907 was shipped on 2023-04-18.
MAX_CONNECTIONS=200
{"status":"Not Found","code":404}
The key to a good stock is patience.
Acme Holdings Ltd reported a loss for the third quarter.
About 300 people walked down the road to the station.
token = next(stream)
Both Visual Studio and Google Chrome need a restart.
The meeting runs from 10:30 to 11:45 on Monday.
"""

# Held-out set: written after the seed table was finalized and never used to tune it.
HELD_OUT_LINES = """
The committee appointed «name:Helen Vasquez» as its treasurer.
Nobody had seen «name:Thomas Ekdahl» since the storm.
In 1998 «name:Rachel Stein» bought the farm from her uncle.
"It was a close thing," said «name:Bartholomew Finch», who coaches the juniors.
Prof. «name:Ilse Brandauer» will give the closing lecture.
Tenant: «name:Yusuf Karaca»
This invoice was approved by «name:Noor El-Amin» on behalf of the board.
We should invite «name:Greg Tolliver» as well.
My landlord, «name:Peter van Houten», never fixed the boiler.
«name:Wendeline Achterberg» was discharged after four nights.
The novel was translated by «name:Corin Maddox» in two years.
Dear Ms «name:Featherstone», thank you for your application.
<user full_name="«name:Olivia Brandt»" role="admin"/>
Both «name:Laura Pike» and «name:Omar Haddad» signed the lease.
They own a cottage at «street:3 Millpond Lane» in Devon.
Deliveries go to the side door of «street:600 West Fulton Street».
Home address: «street:52 Cedar Grove Drive», Apt 4
A fire broke out at «street:118 Kingsley Road» shortly after midnight.
Text me at «local_phone:303.555.0172» when you land.
The landline («local_phone:01632 960284») is out of order.
{"phone": "«local_phone:555-019-8830»"}
For bookings ring «local_phone:(617) 555-0113».
The form lists her SSN as «id_number:219-09-9999».
National Insurance number «id_number:QQ123456C»
He gave his date of birth as «birth_date:14/06/1972».
Born «birth_date:September 2nd, 1958», he trained as a joiner.
birthdate: «birth_date:1990-10-31»
SESSION_SECRET=«secret:b7e1d94c20aa4f6583c9e07d1f2a6b38c4d5e6f7»
const authToken = "«secret:Lm29XqP0vB71sKdE84Ra»";
{"client_id":"demo","client_secret":"«secret:Vn3xK8qTz1Lp60WdYc4s»"}
Log in with the temporary password «secret:Maple4821» and change it at once.
mysql --user=root --password=«secret:b4dger-hill-9» shop
X-Api-Key: «secret:0d4b8e6f1c7a49b2a35e9f08c6d21b74»
signing_key = '«secret:QmFzZTY0TWFkZVVw7Kp2Zx90»'
The United Nations Security Council met on Thursday.
Lake Superior is the largest of the Great Lakes.
Contact Technical Support before returning the device.
sha256: 2cf24dba5fb0a30e26e83b2ac5b9e29e1b161e5c1fa7425e73043362938b9824
The treaty was signed on 28 June 1919.
LOG_LEVEL=debug
Mark each box that applies and sign below.
She lost her key somewhere on the way home.
Population grew from 120,400 to 131,950 in ten years.
{"title": "Winter Sale", "discount": 15}
Press any key to continue.
"""


def parse_annotations(annotated_text):
    """Return the lines with annotations stripped, and the set of `(line_index, kind, start, end)` spans."""
    lines, spans = [], set()
    for line_index, line in enumerate(annotated_text.strip("\n").split("\n")):
        while match := re.search(r"«(\w+):(.*?)»", line):
            spans.add(
                (line_index, match[1], match.start(), match.start() + len(match[2]))
            )
            line = line.replace(match[0], match[2], 1)
        lines.append(line)
    return lines, spans
